"""Running values along the history of each key, with long histories split over tasks.

A plain window puts a whole key in one task. Here rows are dealt by ranges of (key, order), so that the history of a busy
key is cut into pieces. Values run within each piece first; what a piece needs from the earlier ones is then taken from
one row per piece and key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.session import cut_lineage

PIECE = "_piece"


def in_pieces(rows: DataFrame, key: str, order: str) -> DataFrame:
    """Cut the histories into pieces: adds the piece of each row, which ascends along the history of its key."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cut_lineage(rows.repartitionByRange(parts, key, order).withColumn(PIECE, F.spark_partition_id()))


def with_running(
    pieces: DataFrame, keys: list[str], order: str, last: dict[str, Column] | None = None,
    least: dict[str, Column] | None = None, before: bool = False,
) -> DataFrame:
    """Add columns with the last non-null value, or the least one, up to each row of its keys' history.

    ``pieces`` comes from ``in_pieces``; ``keys`` start with its key, and further ones must not change back along a
    history. No key may be null. With ``before`` the row itself does not count. A struct is non-null even when its field
    is null, so it can carry a null value along.
    """
    last, least = last or {}, least or {}
    rows = cut_lineage(pieces.withColumns({f"_own_{name}": value for name, value in {**last, **least}.items()}))
    own = {name: F.col(f"_own_{name}") for name in [*last, *least]}
    end = -1 if before else Window.currentRow
    here = Window.partitionBy(PIECE, *keys).orderBy(order).rowsBetween(Window.unboundedPreceding, end)
    local = rows.withColumns(
        {name: F.last(own[name], ignorenulls=True).over(here) for name in last}
        | {name: F.min(own[name]).over(here) for name in least}
    )
    whole = rows.groupBy(PIECE, *keys).agg(
        *[F.max_by(own[name], F.when(own[name].isNotNull(), F.col(order))).alias(name) for name in last],
        *[F.min(own[name]).alias(name) for name in least],
    )
    earlier = Window.partitionBy(*keys).orderBy(PIECE).rowsBetween(Window.unboundedPreceding, -1)
    carried = whole.select(
        PIECE, *keys,
        *[F.last(name, ignorenulls=True).over(earlier).alias(f"_own_{name}") for name in last],
        *[F.min(name).over(earlier).alias(f"_own_{name}") for name in least],
    )
    joined = local.drop(*[f"_own_{name}" for name in own]).join(carried, [PIECE, *keys])
    values = {name: F.coalesce(F.col(name), own[name]) for name in last}
    values |= {name: F.least(F.col(name), own[name]) for name in least}
    return joined.withColumns(values).drop(*[f"_own_{name}" for name in own])
