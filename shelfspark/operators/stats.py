"""Per-key statistics over ratings, want-to-read shelves, tags and loans.

All of them are exact aggregates that Spark runs as a partial (map-side)
aggregate followed by a final one, so a hot key is pre-combined in every map
task before the shuffle and never lands on one reducer as raw rows.
Distinct counts are planned by Spark as a first aggregate on
(key, distinct column), which spreads a hot key over many reducers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rating_stats(clean_ratings: DataFrame) -> DataFrame:
    """Per book: number and mean of clean ratings."""
    return clean_ratings.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.avg("rating").cast("double").alias("avg_user_rating"),
    )


def to_read_stats(clean_to_read: DataFrame) -> DataFrame:
    """Per book: distinct readers who shelved it (clean pairs are already distinct)."""
    return clean_to_read.groupBy("book_id").agg(F.count(F.lit(1)).alias("to_read_count"))


def tag_stats(clean_book_tags: DataFrame) -> DataFrame:
    """Per external book id: number of tag rows, not distinct tags."""
    return clean_book_tags.groupBy("goodreads_book_id").agg(F.count(F.lit(1)).alias("tag_count"))


def tag_usage(clean_book_tags: DataFrame, clean_tags: DataFrame) -> DataFrame:
    """Book-tag rows per cleaned tag name; unknown tag ids form one null-named group.

    The tag vocabulary is shared by every data size, so the planner broadcasts
    it when its measured size is under the broadcast threshold.
    """
    named = clean_book_tags.select("tag_id").join(clean_tags, "tag_id", "left")
    return named.groupBy("tag_name").agg(F.count(F.lit(1)).alias("usage_count"))


def user_profiles(clean_ratings: DataFrame) -> DataFrame:
    """Per user: number and mean of clean ratings given."""
    return clean_ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("ratings_given"),
        F.avg("rating").cast("double").alias("avg_rating_given"),
    )


def rating_distribution(clean_ratings: DataFrame) -> DataFrame:
    """Rows per rating value present."""
    return clean_ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("count"))


def rating_reach(ratings: DataFrame) -> DataFrame:
    """Per book over raw ratings: rows, distinct raters, mean rating rounded to 4 places."""
    return (
        ratings.filter(F.col("book_id").isNotNull())
        .groupBy("book_id")
        .agg(
            F.count(F.lit(1)).alias("spark_ratings_count"),
            F.countDistinct("user_id").alias("spark_distinct_users_count"),
            F.round(F.avg("rating"), 4).cast("double").alias("spark_average_rating"),
        )
    )


def rating_reach_approx(ratings: DataFrame, log_entries: int = 14) -> DataFrame:
    """As rating_reach, with distinct raters estimated by a theta sketch per book, in one pass.

    A sketch keeps up to ``2 ** log_entries`` hashes. It counts exactly while a book has fewer raters than half of
    that; beyond, its standard error is below 1%.
    """
    return (
        ratings.filter(F.col("book_id").isNotNull())
        .groupBy("book_id")
        .agg(
            F.count(F.lit(1)).alias("spark_ratings_count"),
            F.theta_sketch_estimate(F.theta_sketch_agg("user_id", log_entries)).cast("long").alias("approx_distinct_users"),
            F.round(F.avg("rating"), 4).cast("double").alias("spark_average_rating"),
        )
    )


def to_read_reach(to_read: DataFrame) -> DataFrame:
    """Per book over raw shelves: rows and distinct readers."""
    return (
        to_read.filter(F.col("book_id").isNotNull())
        .groupBy("book_id")
        .agg(
            F.count(F.lit(1)).alias("spark_to_read_count"),
            F.countDistinct("user_id").alias("spark_to_read_users_count"),
        )
    )


def loan_stats(loans: DataFrame) -> DataFrame:
    """Per book: loans made, loans still open, loans stored as LATE."""
    return loans.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("local_loan_count"),
        F.count_if(F.col("return_date").isNull()).alias("local_active_loan_count"),
        F.count_if(F.col("status") == F.lit("LATE")).alias("local_late_count"),
    )


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns`` (diagonal included).

    One pass over the rows: the population variances and covariances are
    Spark's stable moment aggregates, merged map-side, so the shuffle carries
    one small buffer per task. A pair is null when either column is constant
    or there are fewer than two rows; each pair is computed once and mirrored,
    so the matrix is exactly symmetric.
    """
    n = len(columns)
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [F.var_pop(F.col(c).cast("double")).alias(f"v{i}") for i, c in enumerate(columns)]
    aggs += [
        F.covar_pop(F.col(columns[i]).cast("double"), F.col(columns[j]).cast("double")).alias(f"c{i}_{j}")
        for i in range(n) for j in range(i + 1, n)
    ]
    moments = df.agg(*aggs)

    def corr(i: int, j: int):
        defined = (F.col("n") >= 2) & (F.col(f"v{i}") > 0) & (F.col(f"v{j}") > 0)
        if i == j:
            value = F.lit(1.0)
        else:
            a, b = min(i, j), max(i, j)
            r = F.col(f"c{a}_{b}") / F.sqrt(F.col(f"v{a}") * F.col(f"v{b}"))
            value = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
        return F.when(defined, value)

    cells = [
        F.struct(F.lit(x).alias("feature_x"), F.lit(y).alias("feature_y"), corr(i, j).alias("correlation"))
        for i, x in enumerate(columns) for j, y in enumerate(columns)
    ]
    return moments.select(F.inline(F.array(*cells)))
