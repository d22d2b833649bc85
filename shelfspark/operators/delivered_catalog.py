"""Cleaning a recommendation catalog that was delivered from outside, with ids and numbers as text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,4})?\s*$"


def whole_number(text: Column) -> Column:
    """The decimal number that a text states, without its fraction; null if it states none or it is beyond 64 bits.

    Worked out in decimals, as ids of more than 15 digits would not survive a detour over floating point.
    """
    # Digits after the eighteenth decimal place are cut off first, because the cast would round them.
    short = F.regexp_replace(text, r"(\.[0-9]{18})[0-9]+(?=\s*$)", "$1")
    exact = F.when(text.rlike(NUMBER), short).try_cast("decimal(38,18)")
    return F.when(exact >= 0, F.floor(exact)).otherwise(F.ceil(exact)).try_cast("long")


def clean(delivered: DataFrame) -> DataFrame:
    """One typed row per record; ``book_id`` is null where the record has no usable id.

    ``delivered`` has ``book_id``, ``title``, ``authors``, ``goodreads_average_rating``, ``rating_count`` and, if it has
    one, ``popularity_score`` as text, and ``tags`` as a list of names. Numbers may have outer spaces and exponents; those
    missing or unreadable are 0. Null and empty titles and authors get a default, empty and null tag names are left out.
    """
    def number(name: str) -> Column:
        if name not in delivered.columns:
            return F.lit(0.0)
        value = F.when(F.col(name).rlike(NUMBER), F.col(name)).try_cast("double")
        return F.when(F.abs(value) < float("inf"), value).otherwise(0.0)

    def text(name: str, default: str) -> Column:
        return F.when(F.col(name) != "", F.col(name)).otherwise(default)

    return delivered.select(
        whole_number(F.col("book_id")).alias("book_id"),
        text("title", "Sans titre").alias("title"),
        text("authors", "Inconnu").alias("authors"),
        number("goodreads_average_rating").alias("goodreads_average_rating"),
        F.coalesce(whole_number(F.col("rating_count")), F.lit(0)).alias("rating_count"),
        number("popularity_score").alias("popularity_score"),
        F.coalesce(F.filter("tags", lambda name: name != ""), F.array().cast("array<string>")).alias("tag_names"),
    )
