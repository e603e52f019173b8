"""Readers for the listing tables and the brokers' CSV feed."""

from estatelens.sources.tables import (
    CHANGE_COLUMNS,
    LISTING_COLUMNS,
    LISTING_SCHEMA,
    NUMERIC_ATTRIBUTES,
    read_table,
)

__all__ = ["CHANGE_COLUMNS", "LISTING_COLUMNS", "LISTING_SCHEMA", "NUMERIC_ATTRIBUTES", "read_table"]
