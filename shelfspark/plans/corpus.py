"""The cleaned ratings corpus of one data folder, built once per job.

A job that needs several derived tables asks one ``Corpus`` for them, so the
clean tables are planned once and shared by every later step of the job.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfspark.operators import cleaning, enrich, stats
from shelfspark.sources.tables import Tables


class Corpus:
    """The tables of ``data_dir``; ``ratings`` takes the place of its ratings log if given."""

    def __init__(self, spark: SparkSession, data_dir: str, ratings: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.raw = Tables(spark, data_dir)
        self._other_ratings = ratings

    @cached_property
    def books(self) -> DataFrame:
        return cleaning.clean_books(self.raw.books)

    @cached_property
    def ratings(self) -> DataFrame:
        return cleaning.clean_ratings(self.raw.ratings if self._other_ratings is None else self._other_ratings)

    @cached_property
    def tags(self) -> DataFrame:
        return cleaning.clean_tags(self.raw.tags)

    @cached_property
    def book_tags(self) -> DataFrame:
        return cleaning.clean_book_tags(self.raw.book_tags)

    @cached_property
    def to_read(self) -> DataFrame:
        return cleaning.clean_to_read(self.raw.to_read)

    @cached_property
    def enriched(self) -> DataFrame:
        return enrich.enrich_books(self.books, self.ratings, self.to_read, self.book_tags)

    @cached_property
    def tag_usage(self) -> DataFrame:
        return stats.tag_usage(self.book_tags, self.tags)

    @cached_property
    def user_profiles(self) -> DataFrame:
        return stats.user_profiles(self.ratings)

    @cached_property
    def ml_dataset(self) -> DataFrame:
        return enrich.ml_popularity_dataset(self.enriched)

    @cached_property
    def tag_weights(self) -> DataFrame:
        return enrich.book_tag_weights(self.book_tags, self.tags, self.enriched)

    @cached_property
    def recommendation_catalog(self) -> DataFrame:
        return enrich.recommendation_catalog(self.enriched, self.tag_weights)
