"""Structured Streaming ingests that end equal to their batch counterparts."""
