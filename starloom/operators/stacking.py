"""Union of tables with the same schema."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def stack(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the tables by column name, keeping duplicates, and prepend each table's name as ``label_col``."""
    labelled = [
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, labelled)
