"""Joining books with their statistics across the two book id spaces.

Ratings and want-to-read shelves point at the internal id (``books.id``);
book-tag rows point at the external id (``books.book_id``). Statistics are
aggregated to one row per key *before* joining, so a book with millions of
ratings joins as one row and the joins never fan out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions import scores
from shelfspark.operators import stats


def enrich_books(
    clean_books: DataFrame,
    clean_ratings: DataFrame,
    clean_to_read: DataFrame,
    clean_book_tags: DataFrame,
) -> DataFrame:
    """Clean books with rating, want-to-read and tag statistics; missing statistics are 0."""
    r = stats.rating_stats(clean_ratings)
    t = stats.to_read_stats(clean_to_read)
    g = stats.tag_stats(clean_book_tags).withColumnRenamed("goodreads_book_id", "_ext")
    b = clean_books.select(
        F.col("id").alias("book_id"),
        F.col("book_id").alias("goodreads_book_id"),
        "best_book_id",
        "work_id",
        "title",
        "authors",
        "original_publication_year",
        "language_code",
        F.col("average_rating").alias("goodreads_average_rating"),
        F.col("ratings_count").alias("goodreads_ratings_count"),
    )
    joined = (
        b.join(r, "book_id", "left")
        .join(t, "book_id", "left")
        .join(g, F.col("goodreads_book_id") == F.col("_ext"), "left")
    )
    return joined.select(
        "book_id",
        "goodreads_book_id",
        "best_book_id",
        "work_id",
        "title",
        "authors",
        "original_publication_year",
        "language_code",
        "goodreads_average_rating",
        "goodreads_ratings_count",
        F.coalesce("rating_count", F.lit(0)).cast("long").alias("rating_count"),
        F.coalesce("avg_user_rating", F.lit(0.0)).cast("double").alias("avg_user_rating"),
        F.coalesce("to_read_count", F.lit(0)).cast("long").alias("to_read_count"),
        F.coalesce("tag_count", F.lit(0)).cast("long").alias("tag_count"),
    )


ML_DATASET_COLUMNS = [
    "book_id",
    "title",
    "authors",
    "goodreads_average_rating",
    "goodreads_ratings_count",
    "rating_count",
    "avg_user_rating",
    "to_read_count",
    "tag_count",
    "popularity_score",
    "popularity_level",
]


def ml_popularity_dataset(enriched: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Enriched books labelled with the corpus popularity score and its fixed-threshold level.

    ``also`` names further columns of the enriched books to carry along.
    """
    return (
        enriched.withColumn("popularity_score", scores.popularity_score())
        .withColumn("popularity_level", scores.popularity_level())
        .select(*ML_DATASET_COLUMNS, *also)
    )


def book_tag_weights(
    clean_book_tags: DataFrame, clean_tags: DataFrame, enriched: DataFrame
) -> DataFrame:
    """(book_id, tag_name, tag_weight) for book-tag rows of known books and known tags."""
    books = enriched.select(F.col("book_id"), F.col("goodreads_book_id"))
    return (
        clean_book_tags.join(clean_tags, "tag_id", "inner")
        .join(books, "goodreads_book_id", "inner")
        .select("book_id", "tag_name", F.col("count").alias("tag_weight"))
    )


def top_tags_per_book(weights: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` heaviest tags of each book as ordered (tag_name, tag_weight) structs.

    Ranked by weight descending with nulls last, then name; the filter on a
    literal rank lets Spark cut each partition's window early.
    """
    w = Window.partitionBy("book_id").orderBy(
        F.col("tag_weight").desc_nulls_last(), F.col("tag_name").asc_nulls_last()
    )
    ranked = weights.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k)
    return ranked.groupBy("book_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("_rank", "tag_name", "tag_weight"))),
            lambda x: F.struct(x["tag_name"].alias("tag_name"), x["tag_weight"].alias("tag_weight")),
        ).alias("tags")
    )


def recommendation_catalog(enriched: DataFrame, weights: DataFrame, k: int = 8) -> DataFrame:
    """One nested record per book: the ML dataset, the external id and its top-``k`` tags."""
    tags = top_tags_per_book(weights, k)
    empty = F.array().cast("array<struct<tag_name:string,tag_weight:bigint>>")
    return (
        ml_popularity_dataset(enriched, also=("goodreads_book_id",))
        .join(tags, "book_id", "left")
        .select(
            "book_id",
            "goodreads_book_id",
            *ML_DATASET_COLUMNS[1:],
            F.coalesce("tags", empty).alias("tags"),
        )
    )


def book_features(books: DataFrame, ratings: DataFrame, to_read: DataFrame) -> DataFrame:
    """Per raw book row: catalog fields, raw rating and want-to-read reach, engagement score.

    Every null becomes 0 for numbers and '' for text.
    """
    rr = stats.rating_reach(ratings).withColumnRenamed("book_id", "_rid")
    tr = stats.to_read_reach(to_read).withColumnRenamed("book_id", "_tid")
    b = books.select(
        F.col("id").alias("book_id"),
        F.col("book_id").cast("string").alias("goodreads_book_id"),
        "best_book_id",
        "work_id",
        "title",
        "authors",
        "original_publication_year",
        F.col("average_rating").alias("catalog_average_rating"),
        F.col("ratings_count").alias("catalog_ratings_count"),
        "work_ratings_count",
        "work_text_reviews_count",
    )
    j = b.join(rr, F.col("book_id") == F.col("_rid"), "left").join(
        tr, F.col("book_id") == F.col("_tid"), "left"
    )
    long_cols = [
        "book_id", "best_book_id", "work_id", "catalog_ratings_count", "work_ratings_count",
        "work_text_reviews_count", "spark_ratings_count", "spark_distinct_users_count",
        "spark_to_read_count", "spark_to_read_users_count",
    ]
    double_cols = ["original_publication_year", "catalog_average_rating", "spark_average_rating"]
    text_cols = ["goodreads_book_id", "title", "authors"]
    filled = j.select(
        *[F.coalesce(F.col(c).cast("long"), F.lit(0).cast("long")).alias(c) for c in long_cols],
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in double_cols],
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in text_cols],
    )
    return filled.withColumn("spark_popularity_score", scores.engagement_score()).select(
        *BOOK_FEATURE_COLUMNS
    )


BOOK_FEATURE_COLUMNS = [
    "book_id",
    "goodreads_book_id",
    "best_book_id",
    "work_id",
    "title",
    "authors",
    "original_publication_year",
    "catalog_average_rating",
    "catalog_ratings_count",
    "work_ratings_count",
    "work_text_reviews_count",
    "spark_ratings_count",
    "spark_distinct_users_count",
    "spark_average_rating",
    "spark_to_read_count",
    "spark_to_read_users_count",
    "spark_popularity_score",
]
