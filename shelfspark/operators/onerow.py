"""Building one-row summaries from several tables without joining them.

Each part is a one-row aggregate of its own table. The parts are stacked as
(name, value) rows and folded by one tiny global aggregate, so the plan has
no Cartesian product and every table is scanned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_by_side(parts: list[tuple[str, DataFrame]], dtype: str = "bigint") -> DataFrame:
    """Stack one-value aggregates into a single row with one column per part, in order.

    Each DataFrame in ``parts`` must have exactly one row and one column.
    """
    stacked = None
    for name, df in parts:
        value = df.columns[0]
        row = df.select(F.lit(name).alias("_name"), F.col(value).cast(dtype).alias("_value"))
        stacked = row if stacked is None else stacked.unionByName(row)
    return stacked.agg(
        *[F.max(F.when(F.col("_name") == F.lit(name), F.col("_value"))).alias(name) for name, _ in parts]
    )


def merge_rows(parts: list[DataFrame], dtype: str = "bigint") -> DataFrame:
    """Put the columns of several one-row aggregates into a single row; each aggregate is computed once.

    Every DataFrame in ``parts`` must have exactly one row, and no column name may occur twice.
    """
    stacked = None
    for df in parts:
        entries = [F.struct(F.lit(c).alias("_name"), F.col(c).cast(dtype).alias("_value")) for c in df.columns]
        rows = df.select(F.inline(F.array(*entries)))
        stacked = rows if stacked is None else stacked.unionByName(rows)
    names = [c for df in parts for c in df.columns]
    return stacked.agg(*[F.max(F.when(F.col("_name") == F.lit(c), F.col("_value"))).alias(c) for c in names])


def long_form(
    row: DataFrame, columns: list[str], section: str, item_as_name: bool = True, value_type: str = "bigint"
) -> DataFrame:
    """Turn the named columns of a one-row DataFrame into (section, position, item, value) rows."""
    stack = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i + 1).alias("position"),
                    F.lit(c).alias("item"),
                    F.col(c).cast(value_type).alias("value"),
                )
                for i, c in enumerate(columns)
            ]
        )
    )
    return row.select(stack.alias("_e")).select(
        F.lit(section).alias("section"),
        F.col("_e.position").cast("int").alias("position"),
        F.col("_e.item").alias("item"),
        F.col("_e.value").alias("value"),
    )
