"""Null-aware predicates."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import expr


def not_null(*column_names: str) -> Column:
    """Check that all given columns are non-null. Unlike ``dropna``, this filter is pushed down to Parquet scans."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in column_names))


def is_one_of(column: Column, values: Collection) -> Column:
    """Check membership like ``isin``, except that None in ``values`` matches null."""
    matches_non_null = column.isin([value for value in values if value is not None])
    return matches_non_null | column.isNull() if None in values else matches_non_null
