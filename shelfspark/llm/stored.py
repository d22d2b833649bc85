"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfspark.session import new_output_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows as a table of their own and read them back, so that lost executors cost no earlier work."""
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
