"""The rows of the operational snapshots that one batch of ledger outcomes changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.dates import utc_date

DEFAULT_LOAN_DAYS = 14


def changed_inventory(inventory: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The stock rows of all books with commands: each takes its state after the last one."""
    last = (
        outcomes.filter(F.col("has_inventory") & F.col("book_id").isNotNull())
        .groupBy("book_id")
        .agg(
            F.max_by(F.struct("quantity_after", "available_after", "shelf_after"), F.col("seq")).alias("s"),
            F.max("ts").alias("_ts"),
        )
    )
    old = inventory.select(
        "book_id", F.col("is_active").alias("_active"), F.col("last_update").alias("_upd")
    )
    return last.join(old, "book_id", "left").select(
        "book_id",
        F.col("s.quantity_after").alias("quantity"),
        F.col("s.available_after").alias("available_quantity"),
        F.col("s.shelf_after").alias("shelf_location"),
        F.coalesce("_active", F.lit(True)).alias("is_active"),
        F.coalesce("_ts", "_upd").alias("last_update"),
    )


def changed_loans(loans: DataFrame, outcomes: DataFrame, days: int = DEFAULT_LOAN_DAYS) -> DataFrame:
    """Loans made or returned: accepted checkouts as open loans, and loans with an accepted return, closed."""
    accepted = outcomes.filter(F.col("outcome") == "accepted")
    borrow = utc_date(F.col("ts"))
    opened = accepted.filter(F.col("op") == "checkout").select(
        "loan_id", "student_id", "book_id",
        borrow.alias("borrow_date"),
        F.date_add(borrow, F.coalesce(F.col("days"), F.lit(days))).alias("due_date"),
        F.lit(None).cast("date").alias("return_date"),
        F.lit("BORROWED").alias("status"),
        F.col("ts").alias("created_at"),
    )
    returned = accepted.filter(F.col("op") == "return").groupBy("loan_id").agg(
        F.min(utc_date(F.col("ts"))).alias("_ret")
    )
    stored = loans.join(returned.select("loan_id"), "loan_id", "left_semi").select(loans.columns)
    return stored.unionByName(opened).join(returned, "loan_id", "left").select(
        "loan_id", "student_id", "book_id", "borrow_date", "due_date",
        F.coalesce("_ret", "return_date").alias("return_date"),
        F.when(F.col("_ret").isNotNull(), F.lit("RETURNED")).otherwise(F.col("status")).alias("status"),
        "created_at",
    )
