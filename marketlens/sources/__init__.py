"""Readers for the raw tables and loaders into catalog namespaces."""

from marketlens.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
