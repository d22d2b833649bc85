"""Top-k selection with a 1-based rank column.

``top_k`` plans as TakeOrderedAndProject: every partition keeps its own k
best rows and only those k-per-partition rows meet in the final task, so the
cost does not depend on how large the input is. ``top_k_per_group`` filters
a per-group ``row_number`` on a literal k, which Spark turns into a
WindowGroupLimit that also trims rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int | None, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` by ``order`` (a total order), numbered from 1."""
    head = df.orderBy(*order)
    if k is not None:
        head = head.limit(k)
    # At most k rows remain, so numbering them in one partition is cheap.
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w).cast("int"))


def position_within_key(df: DataFrame, key: str, order, out: str = "position") -> DataFrame:
    """1-based position of each row within its ``key`` by the column ``order`` (unique per key).

    A plain per-key window puts a whole key in one task, which fails when one
    key holds a large share of the rows. Here rows are range partitioned on
    (key, order), so a hot key is split over many partitions; each piece is
    numbered locally, and a piece's offset is the number of rows of the same
    key in earlier partitions (a prefix sum over at most one row per piece).
    """
    from shelfspark.session import cut_lineage

    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if not isinstance(order, str):
        df = df.withColumn("_order", order)
        order = "_order"
    pieces = df.repartitionByRange(n, key, order).withColumn("_pid", F.spark_partition_id())
    local = pieces.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid", key).orderBy(order))
    )
    local = cut_lineage(local)
    sizes = local.groupBy(key, "_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(key, "_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    return (
        local.join(offsets, [key, "_pid"])
        .withColumn(out, (F.col("_off") + F.col("_local")).cast("long"))
        .drop("_pid", "_local", "_off", "_order")
    )


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every group by ``order``, numbered from 1 within the group."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= k)
