"""Score and tier formulas, as Column expressions over whole tables.

Weights and thresholds are keyword parameters whose defaults are the values
the catalog has always used, so the scores stay comparable across runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Popularity level names, lowest to highest.
LEVEL_LOW, LEVEL_MEDIUM, LEVEL_HIGH = "faible", "moyenne", "élevée"
LEVELS = (LEVEL_LOW, LEVEL_MEDIUM, LEVEL_HIGH)


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def popularity_score(
    rating_count="rating_count",
    to_read_count="to_read_count",
    tag_count="tag_count",
    goodreads_ratings_count="goodreads_ratings_count",
    weights=(0.4, 0.3, 0.1, 0.2),
) -> Column:
    """Corpus popularity: weighted sum of ratings, want-to-read, tag rows and external ratings."""
    w1, w2, w3, w4 = weights
    return (
        F.lit(w1) * _c(rating_count)
        + F.lit(w2) * _c(to_read_count)
        + F.lit(w3) * _c(tag_count)
        + F.lit(w4) * _c(goodreads_ratings_count)
    ).cast("double")


def popularity_level(score="popularity_score", medium=100000.0, high=600000.0) -> Column:
    """Fixed-threshold tier; a null score is the low tier."""
    s = _c(score)
    return (
        F.when(s >= F.lit(high), F.lit(LEVEL_HIGH))
        .when(s >= F.lit(medium), F.lit(LEVEL_MEDIUM))
        .otherwise(F.lit(LEVEL_LOW))
    )


def engagement_score(
    ratings="spark_ratings_count", to_read="spark_to_read_count", average="spark_average_rating"
) -> Column:
    """Log-damped engagement of raw rating and want-to-read reach, rounded to 4 places."""
    return F.round(
        F.lit(0.45) * F.log1p(_c(ratings))
        + F.lit(0.35) * F.log1p(_c(to_read))
        + F.lit(0.20) * _c(average),
        4,
    )


def global_popularity(
    average_rating="average_rating",
    ratings_count="ratings_count",
    work_ratings_count="work_ratings_count",
    to_read_count="to_read_count",
) -> Column:
    """Catalog-wide popularity from external counts and want-to-read reach; nulls count as 0."""
    def z(c):
        return F.coalesce(_c(c).cast("double"), F.lit(0.0))

    return (
        F.lit(100.0) * z(average_rating)
        + F.lit(1200.0) * F.log1p(z(ratings_count))
        + F.lit(800.0) * F.log1p(z(work_ratings_count))
        + F.lit(500.0) * F.log1p(z(to_read_count))
    )


def tier_by_cutoffs(score: Column, c_medium: Column, c_high: Column) -> Column:
    """Tier a score against two cut-off columns."""
    return (
        F.when(score >= c_high, F.lit(LEVEL_HIGH))
        .when(score >= c_medium, F.lit(LEVEL_MEDIUM))
        .otherwise(F.lit(LEVEL_LOW))
    )


def demand_score(
    global_score="global_popularity_score",
    loans="local_loan_count",
    late="local_late_count",
    per_loan=120.0,
    per_late=30.0,
) -> Column:
    """Local demand: global popularity plus a bonus per loan and a penalty per late loan."""
    return (
        F.coalesce(_c(global_score), F.lit(0.0))
        + F.lit(per_loan) * _c(loans)
        - F.lit(per_late) * _c(late)
    ).cast("double")


def recommended_stock(loans="local_loan_count", low=2, high=12) -> Column:
    """Copies to hold: one per three loans on top of two, clamped to [low, high]."""
    return F.greatest(
        F.lit(low), F.least(F.lit(high), F.floor(_c(loans) / F.lit(3)) + F.lit(2))
    ).cast("long")
