"""Readers for landed tables and files, and writers for the job outputs."""

from marketlens.sources.tables import TABLES, read_table

__all__ = ["TABLES", "read_table"]
