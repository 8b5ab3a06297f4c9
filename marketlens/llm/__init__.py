"""Operators for building training corpora from web-scale text.

Each module holds one operator with a general interface over DataFrames;
``queries`` applies them with production settings to a folder of tables.
"""
