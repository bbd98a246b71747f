"""Readers: parquet tables, text files, JSON collections, stop words, views."""

from revtally.sources.collections import (
    conform_metadata,
    conform_reviews,
    flat_categories,
    read_collection,
)
from revtally.sources.stopwords import read_stopwords, stopword_table
from revtally.sources.tables import SCHEMAS, read_declared, read_table, table_path
from revtally.sources.text_files import read_gzip_lines, read_lines
from revtally.sources.views import register_views, sql

__all__ = [
    "SCHEMAS",
    "conform_metadata",
    "conform_reviews",
    "flat_categories",
    "read_collection",
    "read_declared",
    "read_gzip_lines",
    "read_lines",
    "read_stopwords",
    "read_table",
    "register_views",
    "sql",
    "stopword_table",
    "table_path",
]
