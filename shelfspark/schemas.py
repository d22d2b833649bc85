"""Declared schemas of the raw feeds and operational snapshots.

Every table is read with one of these schemas so that no job depends on type
inference, and so that a missing or renamed column fails at read time.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


L, D, S, I, B, TS, DT = LongType(), DoubleType(), StringType(), IntegerType(), BooleanType(), TimestampType(), DateType()

BOOKS = _schema(
    ("id", L), ("book_id", L), ("best_book_id", L), ("work_id", L), ("books_count", L),
    ("isbn", S), ("isbn13", S), ("authors", S), ("original_publication_year", D),
    ("original_title", S), ("title", S), ("language_code", S), ("average_rating", D),
    ("ratings_count", L), ("work_ratings_count", L), ("work_text_reviews_count", L),
    ("ratings_1", L), ("ratings_2", L), ("ratings_3", L), ("ratings_4", L), ("ratings_5", L),
    ("image_url", S), ("small_image_url", S),
)

RATINGS = _schema(("book_id", L), ("user_id", L), ("rating", I))

TO_READ = _schema(("user_id", L), ("book_id", L))

TAGS = _schema(("tag_id", L), ("tag_name", S))

BOOK_TAGS = _schema(("goodreads_book_id", L), ("tag_id", L), ("count", L))

BOOK_CATALOG = _schema(
    ("book_id", L), ("goodreads_book_id", L), ("best_book_id", L), ("work_id", L),
    ("isbn", S), ("isbn13", S), ("title", S), ("authors", S), ("publication_year", I),
    ("language_code", S), ("average_rating", D), ("ratings_count", L),
    ("work_ratings_count", L), ("work_text_reviews_count", L), ("image_url", S),
    ("small_image_url", S), ("data_source", S), ("is_active", B), ("created_at", TS),
    ("updated_at", TS),
)

BOOK_ANALYTICS = _schema(
    ("book_id", L), ("top_tags_json", S), ("global_popularity_score", D),
    ("global_popularity_level", S), ("avg_user_rating", D), ("to_read_count", L),
    ("tag_count", L), ("local_loan_count", L), ("local_active_loan_count", L),
    ("local_late_count", L), ("demand_score", D), ("recommended_stock", L),
    ("last_sync_at", TS),
)

INVENTORY = _schema(
    ("book_id", L), ("quantity", L), ("available_quantity", L), ("shelf_location", S),
    ("is_active", B), ("last_update", TS),
)

STUDENTS = _schema(
    ("student_id", L), ("full_name", S), ("email", S), ("department", S), ("level", S),
    ("created_at", TS),
)

LOANS = _schema(
    ("loan_id", L), ("student_id", L), ("book_id", L), ("borrow_date", DT), ("due_date", DT),
    ("return_date", DT), ("status", S), ("created_at", TS),
)

COMMANDS = _schema(
    ("seq", L), ("ts", TS), ("op", S), ("book_id", L), ("student_id", L), ("loan_id", L),
    ("days", I), ("quantity", L), ("shelf_location", S),
)

CATEGORIES = _schema(("category_id", L), ("name", S), ("description", S))

BOOK_CATEGORIES = _schema(("book_id", L), ("category_id", L))

STUDENT_EDITS = _schema(
    ("seq", L), ("ts", TS), ("op", S), ("student_id", L), ("full_name", S), ("email", S),
    ("department", S), ("level", S), ("set_fields", ArrayType(S)),
)

INVENTORY_EDITS = _schema(
    ("seq", L), ("ts", TS), ("op", S), ("book_id", L), ("quantity", L), ("available_quantity", L),
    ("shelf_location", S), ("set_fields", ArrayType(S)),
)

RAW_FEEDS = ("books", "ratings", "tags", "book_tags", "to_read")

OPERATIONAL = ("book_catalog", "book_analytics", "inventory", "students", "loans")

SCHEMAS: dict[str, StructType] = {
    "books": BOOKS,
    "ratings": RATINGS,
    "to_read": TO_READ,
    "tags": TAGS,
    "book_tags": BOOK_TAGS,
    "book_catalog": BOOK_CATALOG,
    "book_analytics": BOOK_ANALYTICS,
    "inventory": INVENTORY,
    "students": STUDENTS,
    "loans": LOANS,
    "commands": COMMANDS,
    "categories": CATEGORIES,
    "book_categories": BOOK_CATEGORIES,
    "student_edits": STUDENT_EDITS,
    "inventory_edits": INVENTORY_EDITS,
}
