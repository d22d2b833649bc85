"""Cleaning of the raw feeds into typed, de-duplicated tables.

Each function maps one raw DataFrame to its clean form. They only filter,
project, de-duplicate and fill, so Catalyst pushes the null filters into the
Parquet scan and de-duplication runs as a partial (map-side) aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.schemas import BOOKS

# Text defaults for missing values.
UNTITLED = "Sans titre"
UNKNOWN_AUTHOR = "Inconnu"
UNKNOWN = "unknown"

#: Ratings that one task looks through for repeats. Logs that need no more than a few such tasks are left as they lie.
RATINGS_PER_TASK, FEW_TASKS = 500_000, 4


def keep_first_per_key(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """One row per ``key``: the first by ``order``. Duplicates of a key are rare, so the
    per-key window never holds more than a handful of rows."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def survivor_order(columns: list[str]) -> list[Column]:
    """Column-by-column ascending order with nulls last."""
    return [F.col(c).asc_nulls_last() for c in columns]


def clean_books(books: DataFrame) -> DataFrame:
    """Valid ids, one row per internal id, trimmed and defaulted text, required numbers present."""
    cols = books.columns
    rest = [c for c in cols if c != "id"]
    df = books.filter(F.col("id").isNotNull() & F.col("book_id").isNotNull())
    df = keep_first_per_key(df, "id", survivor_order(rest))
    df = (
        df.withColumn("title", F.coalesce(F.trim("title"), F.lit(UNTITLED)))
        .withColumn("authors", F.coalesce(F.trim("authors"), F.lit(UNKNOWN_AUTHOR)))
        .withColumn("language_code", F.coalesce(F.lower(F.trim("language_code")), F.lit(UNKNOWN)))
    )
    df = df.filter(F.col("average_rating").isNotNull() & F.col("ratings_count").isNotNull())
    return df.select(*[F.col(f.name).cast(f.dataType) for f in BOOKS.fields])


def clean_ratings(ratings: DataFrame, lo: int = 1, hi: int = 5) -> DataFrame:
    """Complete rows with a rating in [lo, hi], each distinct row once.

    Repeats are rare, so a task that looks for them holds nearly all of its rows. A long log is therefore first dealt over
    as many tasks as its length asks for, by reader and book, so that busy readers are spread as well.
    """
    complete = ratings.select("book_id", "user_id", "rating").filter(
        F.col("book_id").isNotNull() & F.col("user_id").isNotNull() & F.col("rating").between(lo, hi)
    )
    tasks = -(-ratings.count() // RATINGS_PER_TASK)
    if tasks > FEW_TASKS:
        complete = complete.repartition(tasks, "user_id", "book_id")
    return complete.distinct()


def clean_tags(tags: DataFrame) -> DataFrame:
    """One normalized name per tag id: the smallest trimmed lower-cased name, else 'unknown'."""
    return (
        tags.filter(F.col("tag_id").isNotNull())
        .groupBy("tag_id")
        .agg(F.min(F.lower(F.trim("tag_name"))).alias("tag_name"))
        .select("tag_id", F.coalesce("tag_name", F.lit(UNKNOWN)).alias("tag_name"))
    )


def clean_book_tags(book_tags: DataFrame) -> DataFrame:
    """Rows with both keys, each distinct row once; counts kept as they are."""
    return (
        book_tags.select("goodreads_book_id", "tag_id", "count")
        .filter(F.col("goodreads_book_id").isNotNull() & F.col("tag_id").isNotNull())
        .distinct()
    )


def clean_to_read(to_read: DataFrame) -> DataFrame:
    """Distinct complete (user, book) pairs."""
    return (
        to_read.select("user_id", "book_id")
        .filter(F.col("user_id").isNotNull() & F.col("book_id").isNotNull())
        .distinct()
    )


def blank_to(col: str, default: str) -> Column:
    """Null or empty text becomes ``default``."""
    c = F.col(col)
    return F.when(c.isNull() | (c == F.lit("")), F.lit(default)).otherwise(c)


def normalize_catalog_feed(books: DataFrame) -> DataFrame:
    """Raw book rows in catalog shape: renamed ids, zero-defaulted numbers, default text.

    Drops nothing: repeated ids stay, so the result has one row per input row.
    """
    def z(c, t):
        return F.coalesce(F.col(c).try_cast(t), F.lit(0).cast(t))

    return books.select(
        F.col("id").alias("book_id"),
        F.col("book_id").alias("goodreads_book_id"),
        "best_book_id",
        "work_id",
        "isbn",
        "isbn13",
        blank_to("title", UNTITLED).alias("title"),
        blank_to("authors", UNKNOWN_AUTHOR).alias("authors"),
        F.coalesce(F.col("original_publication_year").try_cast("int"), F.lit(0)).alias("publication_year"),
        "language_code",
        z("average_rating", "double").alias("average_rating"),
        z("ratings_count", "long").alias("ratings_count"),
        z("work_ratings_count", "long").alias("work_ratings_count"),
        z("work_text_reviews_count", "long").alias("work_text_reviews_count"),
        "image_url",
        "small_image_url",
    )
