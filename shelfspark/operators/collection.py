"""Operators on the collection and its readers: categories, purchases and removal of students."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.scores import recommended_stock


def _or_zero(column: str):
    return F.coalesce(column, F.lit(0)).cast("long").alias(column)


def books_with_category(catalog: DataFrame, book_categories: DataFrame, categories: DataFrame, inventory: DataFrame) -> DataFrame:
    """Every catalog book with its category's name and its stock; a category that is not known keeps its id, without a name."""
    names = categories.select("category_id", F.col("name").alias("category_name"))
    stock = inventory.select("book_id", "quantity", "available_quantity")
    joined = catalog.join(book_categories, "book_id", "left").join(names, "category_id", "left").join(stock, "book_id", "left")
    return joined.select(
        "book_id", "title", "authors", "isbn", "category_id", "category_name", "publication_year", "average_rating",
        "ratings_count", _or_zero("quantity"), _or_zero("available_quantity"),
    )


def category_circulation(catalog: DataFrame, book_categories: DataFrame, categories: DataFrame, loans: DataFrame) -> DataFrame:
    """Books and loans per category, those without books included; books of no known category share one row without an id."""
    per_book = loans.groupBy("book_id").agg(F.count("*").alias("loans"), F.count_if(F.col("return_date").isNull()).alias("active"))
    known = book_categories.join(categories.select("category_id"), "category_id")
    books = catalog.select("book_id").join(known, "book_id", "left").join(per_book, "book_id", "left")
    counts = books.groupBy("category_id").agg(F.count("*").alias("count"), F.sum("loans").alias("loans_count"), F.sum("active").alias("active_loans_count"))
    named = categories.select("category_id", F.col("name").alias("category")).join(counts, "category_id", "left")
    others = counts.where("category_id is null").withColumn("category", F.lit(None).cast("string"))
    columns = [_or_zero(c) for c in ("count", "loans_count", "active_loans_count")]
    return named.unionByName(others).select("category_id", "category", *columns)


def purchase_plan(catalog: DataFrame, inventory: DataFrame, loans: DataFrame) -> DataFrame:
    """The active books whose loans call for more copies than there are, with the number of copies to buy."""
    active = catalog.where(F.coalesce("is_active", F.lit(True))).select("book_id", "title")
    borrowed = loans.groupBy("book_id").agg(F.count("*").alias("loans"))
    stock = inventory.select("book_id", "quantity")
    joined = active.join(borrowed, "book_id", "left").join(stock, "book_id", "left")
    wanted = recommended_stock(F.coalesce("loans", F.lit(0))).alias("recommended_stock")
    planned = joined.select("book_id", "title", _or_zero("quantity"), wanted)
    return planned.withColumn("copies_to_buy", F.col("recommended_stock") - F.col("quantity")).where("copies_to_buy > 0")


def remove_students(edits: DataFrame, students: DataFrame, loans: DataFrame) -> DataFrame:
    """One outcome per deletion: the first one of a stored student is accepted and takes the student's loans along."""
    deletions = edits.where("op = 'delete'").groupBy("seq").agg(F.first("student_id").alias("student_id"))
    first = deletions.where("student_id is not null").groupBy("student_id").agg(F.min("seq").alias("seq"))
    accepted = first.join(students.select("student_id"), "student_id", "left_semi")
    owned = loans.join(accepted, "student_id", "left_semi").groupBy("student_id").agg(F.count("*").alias("removed_loans"))
    accepted = accepted.join(owned, "student_id", "left").select("seq", F.lit("accepted").alias("outcome"), "removed_loans")
    refusal = F.when(F.col("student_id").isNull(), "missing_id").otherwise("unknown_student")
    joined = deletions.join(accepted, "seq", "left")
    return joined.select("seq", "student_id", F.coalesce("outcome", refusal).alias("outcome"), _or_zero("removed_loans"))
