"""Applying batches of circulation commands to the operational snapshots.

A batch of one kind (checkouts, returns or stock updates) needs no per-book
loop: its outcome follows from joins, aggregates and a position within each
book. Commands that share a ``seq`` are retries of one command and count once.
Each function returns one outcome row per command plus the new snapshots;
nothing is updated in place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfspark.functions.dates import utc_date
from shelfspark.operators.rankings import position_within_key

OPS = ("checkout", "return", "stock")
DEFAULT_LOAN_DAYS = 14


def distinct_commands(commands: DataFrame, op: str | None = None) -> DataFrame:
    """One row per ``seq`` (retried copies are identical rows)."""
    df = commands if op is None else commands.filter(F.col("op") == F.lit(op))
    return df.dropDuplicates(["seq"])


def command_problem() -> Column:
    """Why a command cannot be applied whatever the state, or null when it is well formed."""
    op, book, student, loan = F.col("op"), F.col("book_id"), F.col("student_id"), F.col("loan_id")
    return (
        F.when(~op.isin(*OPS) | op.isNull(), F.lit("unknown_op"))
        .when(op.isin("checkout", "stock") & book.isNull(), F.lit("missing_book"))
        .when((op == "checkout") & student.isNull(), F.lit("missing_student"))
        .when(op.isin("checkout", "return") & loan.isNull(), F.lit("missing_loan"))
        .when(
            (op == "stock") & F.col("quantity").isNull() & F.col("shelf_location").isNull(),
            F.lit("empty_stock"),
        )
    )


def validate_commands(commands: DataFrame) -> DataFrame:
    """Every distinct command with ``valid`` and the first ``reason`` it is malformed."""
    return distinct_commands(commands).withColumn("reason", command_problem()).withColumn(
        "valid", F.col("reason").isNull()
    )


def _flag(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.select(key).filter(F.col(key).isNotNull()).distinct().withColumn(name, F.lit(True))


@dataclass
class CheckoutResult:
    outcomes: DataFrame
    loans: DataFrame
    inventory: DataFrame


def apply_checkouts(
    commands: DataFrame, students: DataFrame, catalog: DataFrame, inventory: DataFrame,
    loans: DataFrame, days: int = DEFAULT_LOAN_DAYS,
) -> CheckoutResult:
    """Accept checkouts in ``seq`` order while a book has copies; refuse the rest with a reason."""
    req = distinct_commands(commands, "checkout").select(
        "seq", "ts", "loan_id", "student_id", "book_id", "days"
    )
    stock = inventory.select(
        "book_id", F.lit(True).alias("_has_inv"),
        F.coalesce("available_quantity", F.lit(0)).alias("_avail"),
    )
    j = (
        req.join(_flag(students, "student_id", "_known_student"), "student_id", "left")
        .join(_flag(catalog, "book_id", "_known_book"), "book_id", "left")
        .join(stock, "book_id", "left")
    )
    reason = (
        F.when(F.col("student_id").isNull() | F.col("book_id").isNull() | F.col("loan_id").isNull(),
               F.lit("missing_id"))
        .when(F.col("_known_student").isNull(), F.lit("unknown_student"))
        .when(F.col("_known_book").isNull(), F.lit("unknown_book"))
        .when(F.col("_has_inv").isNull(), F.lit("no_inventory"))
    )
    j = j.withColumn("_reason", reason)
    valid = position_within_key(j.filter(F.col("_reason").isNull()), "book_id", "seq", "_pos")
    decided = valid.withColumn(
        "_reason", F.when(F.col("_pos") > F.col("_avail"), F.lit("no_copy"))
    ).drop("_pos").unionByName(j.filter(F.col("_reason").isNotNull()))
    accepted = F.col("_reason").isNull()
    borrow = utc_date(F.col("ts"))
    outcomes = decided.select(
        "seq", "loan_id", "student_id", "book_id",
        F.coalesce("_reason", F.lit("accepted")).alias("outcome"),
        F.when(accepted, borrow).alias("borrow_date"),
        F.when(accepted, F.date_add(borrow, F.coalesce(F.col("days"), F.lit(days)))).alias("due_date"),
        "ts",
    )
    new_loans = outcomes.filter(F.col("outcome") == "accepted").select(
        "loan_id", "student_id", "book_id", "borrow_date", "due_date",
        F.lit(None).cast("date").alias("return_date"), F.lit("BORROWED").alias("status"),
        F.col("ts").alias("created_at"),
    )
    taken = new_loans.groupBy("book_id").agg(F.count(F.lit(1)).alias("_taken"))
    new_inventory = inventory.join(taken, "book_id", "left").select(
        "book_id", "quantity",
        F.when(F.col("_taken").isNull(), F.col("available_quantity"))
        .otherwise(F.greatest(F.coalesce("available_quantity", F.lit(0)) - F.col("_taken"), F.lit(0)))
        .cast("long").alias("available_quantity"),
        "shelf_location", "is_active", "last_update",
    )
    return CheckoutResult(outcomes.drop("ts"), loans.unionByName(new_loans), new_inventory)


@dataclass
class ReturnResult:
    outcomes: DataFrame
    loans: DataFrame
    inventory: DataFrame


def apply_returns(commands: DataFrame, loans: DataFrame, inventory: DataFrame) -> ReturnResult:
    """Accept the first return of each open loan; restore copies up to the owned quantity."""
    req = distinct_commands(commands, "return").select("seq", "ts", "loan_id")
    known = loans.select(
        "loan_id", F.col("book_id").alias("_book"), F.lit(True).alias("_known"),
        F.col("return_date").isNotNull().alias("_closed"),
    )
    j = req.join(known, "loan_id", "left")
    eligible = F.col("loan_id").isNotNull() & F.col("_known").isNotNull() & ~F.col("_closed")
    # A loan is returned a handful of times at most, so the per-loan window stays small; returns that cannot be
    # accepted, such as all those without a loan id, are spread by their own number.
    first = Window.partitionBy("loan_id", F.when(~eligible, F.col("seq"))).orderBy("seq")
    j = j.withColumn("_nth", F.when(eligible, F.row_number().over(first)))
    reason = (
        F.when(F.col("loan_id").isNull(), F.lit("missing_id"))
        .when(F.col("_known").isNull(), F.lit("unknown_loan"))
        .when(F.col("_closed") | (F.col("_nth") > 1), F.lit("already_returned"))
    )
    outcomes = j.select(
        "seq", "loan_id", F.col("_book").alias("book_id"),
        F.coalesce(reason, F.lit("accepted")).alias("outcome"),
        F.when(reason.isNull(), utc_date(F.col("ts"))).alias("return_date"),
    )
    done = outcomes.filter(F.col("outcome") == "accepted").select(
        "loan_id", F.col("return_date").alias("_ret")
    )
    new_loans = loans.join(done, "loan_id", "left").select(
        "loan_id", "student_id", "book_id", "borrow_date", "due_date",
        F.coalesce("_ret", "return_date").alias("return_date"),
        F.when(F.col("_ret").isNotNull(), F.lit("RETURNED")).otherwise(F.col("status")).alias("status"),
        "created_at",
    )
    back = outcomes.filter(F.col("outcome") == "accepted").groupBy("book_id").agg(
        F.count(F.lit(1)).alias("_back")
    )
    new_inventory = inventory.join(back, "book_id", "left").select(
        "book_id", "quantity",
        F.when(F.col("_back").isNull(), F.col("available_quantity"))
        .otherwise(
            F.least(
                F.coalesce("available_quantity", F.lit(0)) + F.col("_back"),
                F.coalesce("quantity", F.lit(0)),
            )
        )
        .cast("long").alias("available_quantity"),
        "shelf_location", "is_active", "last_update",
    )
    return ReturnResult(outcomes, new_loans, new_inventory)


@dataclass
class StockResult:
    outcomes: DataFrame
    inventory: DataFrame


def apply_stock_updates(
    commands: DataFrame, catalog: DataFrame, inventory: DataFrame, loans: DataFrame
) -> StockResult:
    """Apply the last quantity and shelf per book; reset availability from open loans."""
    req = distinct_commands(commands, "stock").select("seq", "ts", "book_id", "quantity", "shelf_location")
    j = req.join(_flag(catalog, "book_id", "_known_book"), "book_id", "left")
    reason = (
        F.when(F.col("book_id").isNull(), F.lit("missing_id"))
        .when(F.col("_known_book").isNull(), F.lit("unknown_book"))
    )
    j = j.withColumn("_reason", reason)
    ok = j.filter(F.col("_reason").isNull())
    last = ok.groupBy("book_id").agg(
        F.max_by("quantity", F.when(F.col("quantity").isNotNull(), F.col("seq"))).alias("_q"),
        F.max_by("shelf_location", F.when(F.col("shelf_location").isNotNull(), F.col("seq"))).alias("_shelf"),
    )
    open_loans = loans.filter(F.col("return_date").isNull()).groupBy("book_id").agg(
        F.count(F.lit(1)).alias("_open")
    )
    inv = inventory.withColumn("_has_inv", F.lit(True))
    merged = last.join(inv, "book_id", "left").join(open_loans, "book_id", "left")
    quantity = F.coalesce("_q", F.when(F.col("_has_inv").isNull(), F.lit(0)).otherwise(F.col("quantity")))
    available = F.when(
        F.col("_q").isNotNull(),
        F.greatest(F.col("_q") - F.coalesce("_open", F.lit(0)), F.lit(0)),
    ).otherwise(F.when(F.col("_has_inv").isNull(), F.lit(0)).otherwise(F.col("available_quantity")))
    updated = merged.select(
        "book_id",
        quantity.cast("long").alias("quantity"),
        available.cast("long").alias("available_quantity"),
        F.coalesce("_shelf", "shelf_location").alias("shelf_location"),
        F.coalesce("is_active", F.lit(True)).alias("is_active"),
        "last_update",
    )
    new_inventory = inventory.join(updated.select("book_id"), "book_id", "left_anti").unionByName(updated)
    outcomes = j.join(updated, "book_id", "left").select(
        "seq", "book_id",
        F.coalesce("_reason", F.lit("accepted")).alias("outcome"),
        F.when(F.col("_reason").isNull(), updated["quantity"]).alias("quantity"),
        F.when(F.col("_reason").isNull(), updated["available_quantity"]).alias("available_quantity"),
        F.when(F.col("_reason").isNull(), updated["shelf_location"]).alias("shelf_location"),
    )
    return StockResult(outcomes, new_inventory)
