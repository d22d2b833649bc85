"""Loans, stock and the dashboards built on them.

``as_of`` is always an explicit parameter; nothing reads the wall clock. Loan
lateness has three meanings and each is kept: open and past due by date
(dashboards), stored status ``LATE`` (demand score), and the refreshed status
written by ``mark_overdue``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions import scores
from shelfspark.functions.dates import date_lit
from shelfspark.functions.scores import LEVEL_LOW
from shelfspark.operators import rankings, stats
from shelfspark.operators.catalog import book_view
from shelfspark.operators.onerow import merge_rows

UNKNOWN_STUDENT = "Étudiant inconnu"
UNKNOWN_BOOK = "Livre inconnu"
LOAN_STATUSES = ("BORROWED", "LATE", "RETURNED")


def is_open() -> Column:
    return F.col("return_date").isNull()


def is_overdue(as_of) -> Column:
    return is_open() & (F.col("due_date") < date_lit(as_of))


def overdue_loans(loans: DataFrame, students: DataFrame, catalog: DataFrame, as_of) -> DataFrame:
    """Open loans past due at ``as_of`` with names and days late."""
    s = students.select("student_id", F.col("full_name").alias("_name"))
    b = catalog.select("book_id", F.col("title").alias("_title"))
    return (
        loans.filter(is_overdue(as_of))
        .join(s, "student_id", "left")
        .join(b, "book_id", "left")
        .select(
            "loan_id", "student_id", "book_id",
            F.coalesce("_name", F.lit(UNKNOWN_STUDENT)).alias("student_name"),
            F.coalesce("_title", F.lit(UNKNOWN_BOOK)).alias("book_title"),
            "due_date",
            F.greatest(F.datediff(date_lit(as_of), F.col("due_date")), F.lit(0)).cast("int").alias("days_late"),
        )
    )


def loan_details(loans: DataFrame, students: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every loan with its student's name and book title, null when unknown."""
    s = students.select("student_id", F.col("full_name").alias("student_name"))
    b = catalog.select("book_id", F.col("title").alias("book_title"))
    return loans.join(s, "student_id", "left").join(b, "book_id", "left").select(
        "loan_id", "student_id", "book_id", "borrow_date", "due_date", "return_date", "status",
        "student_name", "book_title",
    )


def recent_loans(details: DataFrame, k: int = 100) -> DataFrame:
    order = [F.col("borrow_date").desc(), F.col("loan_id").desc()]
    return rankings.top_k(details, order, k).select(
        "rank", "loan_id", "borrow_date", "due_date", "status", "student_name", "book_title"
    )


def student_loan_counts(students: DataFrame, loans: DataFrame) -> DataFrame:
    """Every student with the number of loans they made, zero included."""
    counts = loans.groupBy("student_id").agg(F.count(F.lit(1)).alias("loans_count"))
    return students.join(counts, "student_id", "left").select(
        "student_id", "full_name", F.coalesce("loans_count", F.lit(0)).cast("long").alias("loans_count")
    )


def loan_status_counts(loans: DataFrame, as_of) -> DataFrame:
    """One row: loans on time, late by date, and returned."""
    return loans.agg(
        (F.count_if(is_open()) - F.count_if(is_overdue(as_of))).alias("BORROWED"),
        F.count_if(is_overdue(as_of)).alias("LATE"),
        F.count_if(~is_open()).alias("RETURNED"),
    )


def loan_status_breakdown(loans: DataFrame, as_of) -> DataFrame:
    """Always three rows: BORROWED, LATE and RETURNED derived from dates."""
    row = loan_status_counts(loans, as_of)
    return row.select(
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("status"), F.col(s).cast("long").alias("count")) for s in LOAN_STATUSES])
        ).alias("r")
    ).select("r.status", "r.count")


def librarian_kpis(
    catalog: DataFrame, inventory: DataFrame, students: DataFrame, loans: DataFrame, as_of
) -> DataFrame:
    """One row of librarian counters; each table is scanned once by a conditional aggregate."""
    row = merge_rows([
        catalog.agg(F.count(F.lit(1)).alias("total_book_titles")),
        inventory.agg(
            F.coalesce(F.sum("quantity"), F.lit(0)).alias("total_book_copies"),
            F.coalesce(F.sum("available_quantity"), F.lit(0)).alias("available_books"),
            F.count_if(F.col("available_quantity") <= 1).alias("low_stock_books"),
            F.count_if(F.col("available_quantity") <= 0).alias("out_of_stock_books"),
        ),
        loans.agg(
            F.count(F.lit(1)).alias("total_loans"),
            F.count_if(is_open()).alias("active_loans"),
            F.count_if(~is_open()).alias("returned_loans"),
            F.count_if(is_overdue(as_of)).alias("late_loans"),
        ),
        students.agg(F.count(F.lit(1)).alias("total_students")),
    ])
    return row.select(
        "total_book_titles", "total_book_copies", "available_books",
        F.greatest(F.col("total_book_copies") - F.col("available_books"), F.lit(0)).alias("borrowed_books"),
        "total_loans", "active_loans", "returned_loans", "late_loans", "total_students",
        "low_stock_books", "out_of_stock_books",
    )


KPI_COLUMNS = [
    "total_book_titles", "total_book_copies", "available_books", "borrowed_books", "total_loans",
    "active_loans", "returned_loans", "late_loans", "total_students", "low_stock_books",
    "out_of_stock_books",
]


def library_summary(
    catalog: DataFrame, inventory: DataFrame, students: DataFrame, loans: DataFrame
) -> DataFrame:
    """One row for the public dashboard: catalog, stocked titles, copies, students, loans."""
    row = merge_rows([
        catalog.agg(F.count(F.lit(1)).alias("catalog_books")),
        inventory.agg(
            F.count(F.lit(1)).alias("stocked_titles"),
            F.coalesce(F.sum("quantity"), F.lit(0)).alias("total_copies"),
            F.coalesce(F.sum("available_quantity"), F.lit(0)).alias("available_copies"),
        ),
        students.agg(F.count(F.lit(1)).alias("students")),
        loans.agg(F.count(F.lit(1)).alias("total_loans"), F.count_if(is_open()).alias("active_loans")),
    ])
    return row.select(
        "catalog_books", "stocked_titles", "total_copies", "available_copies",
        F.greatest(F.col("total_copies") - F.col("available_copies"), F.lit(0)).alias("borrowed_copies"),
        "students", "total_loans", "active_loans",
    )


SUMMARY_COLUMNS = [
    "catalog_books", "stocked_titles", "total_copies", "available_copies", "borrowed_copies",
    "students", "total_loans", "active_loans",
]


def stock_alerts(catalog: DataFrame, analytics: DataFrame, inventory: DataFrame, at_most: int = 1) -> DataFrame:
    """Stocked catalog books with at most ``at_most`` copies available, with their book record."""
    low = inventory.filter(
        F.col("available_quantity").isNotNull() & (F.col("available_quantity") <= at_most)
    ).select("book_id")
    view = book_view(catalog.join(low, "book_id", "left_semi"), analytics, inventory)
    return view.select(
        "book_id", "title", "quantity", "available_quantity", "shelf_location",
        "global_popularity_level", "recommended_stock",
    )


def lowest_stock(catalog: DataFrame, analytics: DataFrame, inventory: DataFrame, k: int = 10) -> DataFrame:
    order = [F.col("available_quantity").asc(), F.col("title").asc(), F.col("book_id").asc()]
    top = rankings.top_k(stock_alerts(catalog, analytics, inventory), order, k)
    return top.select(
        "rank", "book_id", "title", "available_quantity", "global_popularity_level",
        "recommended_stock",
        F.when(F.col("available_quantity") <= 0, F.lit("rupture")).otherwise(F.lit("faible")).alias("alert_level"),
    )


def top_borrowed(catalog: DataFrame, loans: DataFrame, k: int = 10) -> DataFrame:
    """Catalog books by number of loans; unborrowed books never appear."""
    counts = loans.groupBy("book_id").agg(F.count(F.lit(1)).alias("loan_count"))
    joined = counts.join(catalog.select("book_id", "title"), "book_id", "inner")
    order = [F.col("loan_count").desc(), F.col("title").asc(), F.col("book_id").asc()]
    return rankings.top_k(joined, order, k).select("rank", "book_id", "title", "loan_count")


def top_popular(catalog: DataFrame, analytics: DataFrame, k: int = 5) -> DataFrame:
    """Catalog books with the highest stored global popularity score."""
    joined = catalog.select("book_id", "title", "authors").join(
        analytics.select("book_id", "global_popularity_score", "global_popularity_level"), "book_id", "inner"
    )
    order = [F.col("global_popularity_score").desc_nulls_last(), F.col("title").asc(), F.col("book_id").asc()]
    return rankings.top_k(joined, order, k).select(
        "rank", "book_id", "title", "authors", "global_popularity_score", "global_popularity_level"
    )


LOCAL_COLUMNS = ["local_loan_count", "local_active_loan_count", "local_late_count"]
ANALYTICS_COLUMNS = [
    "book_id", "top_tags_json", "global_popularity_score", "global_popularity_level",
    "avg_user_rating", "to_read_count", "tag_count", "local_loan_count", "local_active_loan_count",
    "local_late_count", "demand_score", "recommended_stock", "last_sync_at",
]


def refreshed_rows(catalog_keys: DataFrame, analytics: DataFrame, loans: DataFrame) -> DataFrame:
    """Analytics rows of the given catalog books with loan counts, demand and stock recomputed.

    Books without an analytics row get one with neutral global values.
    """
    ls = stats.loan_stats(loans)
    old = analytics.drop(*LOCAL_COLUMNS, "demand_score", "recommended_stock")
    j = catalog_keys.join(old, "book_id", "left").join(ls, "book_id", "left")
    base = j.select(
        "book_id",
        "top_tags_json",
        F.when(F.col("_has_row"), F.col("global_popularity_score")).otherwise(F.lit(0.0)).alias("global_popularity_score"),
        F.when(F.col("_has_row"), F.col("global_popularity_level")).otherwise(F.lit(LEVEL_LOW)).alias("global_popularity_level"),
        F.when(F.col("_has_row"), F.col("avg_user_rating")).otherwise(F.lit(0.0)).alias("avg_user_rating"),
        F.when(F.col("_has_row"), F.col("to_read_count")).otherwise(F.lit(0).cast("long")).alias("to_read_count"),
        F.when(F.col("_has_row"), F.col("tag_count")).otherwise(F.lit(0).cast("long")).alias("tag_count"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in LOCAL_COLUMNS],
        "last_sync_at",
        "_has_row",
    )
    top_tags = F.when(F.col("_has_row"), F.col("top_tags_json")).otherwise(F.lit("[]"))
    return base.select(
        "book_id",
        top_tags.alias("top_tags_json"),
        "global_popularity_score", "global_popularity_level", "avg_user_rating", "to_read_count",
        "tag_count", *LOCAL_COLUMNS,
        scores.demand_score().alias("demand_score"),
        scores.recommended_stock().alias("recommended_stock"),
        "last_sync_at",
    )


def refresh_local_analytics(
    catalog: DataFrame, analytics: DataFrame, loans: DataFrame, books: DataFrame | None = None
) -> DataFrame:
    """New analytics snapshot with loan counts, demand and stock rewritten for catalog books
    (or only for ``books``, a DataFrame of book ids); every other row is kept as it was."""
    keys = catalog.select("book_id")
    if books is not None:
        keys = keys.join(books.select("book_id").distinct(), "book_id", "left_semi")
        loans = loans.join(keys, "book_id", "left_semi")
    marked = analytics.withColumn("_has_row", F.lit(True))
    fresh = refreshed_rows(keys, marked, loans)
    kept = analytics.join(keys, "book_id", "left_anti").select(*ANALYTICS_COLUMNS)
    return fresh.unionByName(kept)


def recompute_availability(inventory: DataFrame, loans: DataFrame) -> DataFrame:
    """Available copies reset to owned copies minus open loans, never below zero."""
    open_loans = loans.filter(is_open()).groupBy("book_id").agg(F.count(F.lit(1)).alias("open_loans"))
    j = inventory.join(open_loans, "book_id", "left")
    return j.select(
        "book_id",
        "quantity",
        F.coalesce("open_loans", F.lit(0)).cast("long").alias("open_loans"),
        F.greatest(
            F.coalesce("quantity", F.lit(0)) - F.coalesce("open_loans", F.lit(0)), F.lit(0)
        ).cast("long").alias("available_quantity"),
        "shelf_location",
        "is_active",
        "last_update",
    )


def mark_overdue(loans: DataFrame, as_of) -> DataFrame:
    """Loans with status LATE stored on every open loan past due; ``changed`` flags updates."""
    new_status = F.when(is_overdue(as_of), F.lit("LATE")).otherwise(F.col("status"))
    return loans.withColumn("_new", new_status).select(
        "loan_id", "student_id", "book_id", "borrow_date", "due_date", "return_date",
        F.col("_new").alias("status"),
        "created_at",
        (~F.col("_new").eqNullSafe(F.col("status"))).alias("changed"),
    )
