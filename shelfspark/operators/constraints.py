"""Integrity checks of the operational tables, one output row per violation.

The rules on single rows, missing parents included, are all judged in one pass over a table, which emits a list of
violations per row. Repeated keys are found by one aggregate per table. Nothing is collected.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TableRules:
    """What the rows of one table must keep: ``key`` names a row in the report.

    ``unique`` maps columns to the rule that forbids repeated values. ``parents`` maps a column to the table and column that
    must hold its non-null values. ``ranges`` maps a column to its least and greatest value; null is out of range.
    """

    name: str
    rows: DataFrame
    key: Column
    unique: dict[str, str] | None = None
    required: tuple[str, ...] = ()
    parents: dict[str, tuple[DataFrame, str]] | None = None
    ranges: dict[str, tuple[int, int]] | None = None


def _violation(rule: str, column: str, broken: Column) -> Column:
    bad = F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name"), F.col(column).cast("string").alias("bad_value"))
    return F.when(broken, bad)


def row_violations(table: TableRules) -> DataFrame:
    """Null, dangling and out-of-range values, once per row that has them."""
    rows, checks = table.rows, [_violation("not_null", c, F.col(c).isNull()) for c in table.required]
    for c, (parent, parent_key) in (table.parents or {}).items():
        known = parent.select(F.col(parent_key).alias(c)).where(F.col(c).isNotNull()).distinct()
        rows = rows.join(known.withColumn(f"_known_{c}", F.lit(True)), c, "left")
        checks.append(_violation("foreign_key", c, F.col(c).isNotNull() & F.col(f"_known_{c}").isNull()))
    for c, (least, greatest) in (table.ranges or {}).items():
        in_range = F.coalesce(F.col(c).between(least, greatest), F.lit(False))
        checks.append(_violation(f"{c}_range", c, ~in_range))
    return rows.select(table.key.cast("string").alias("key_value"), F.inline(F.array_compact(F.array(*checks)))).select(
        F.lit(table.name).alias("table_name"), "rule", "column_name", "key_value", "bad_value"
    )


def repeated_values(table: TableRules) -> DataFrame:
    """Values held by more than one row, once per value."""
    values = [F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("column_name"), F.col(c).cast("string").alias("key_value"))
              for c, rule in table.unique.items()]
    held = table.rows.select(F.inline(F.array(*values))).where("key_value is not null")
    repeated = held.groupBy("rule", "column_name", "key_value").count().where("count > 1")
    return repeated.select(
        F.lit(table.name).alias("table_name"), "rule", "column_name", "key_value", F.col("key_value").alias("bad_value")
    )


def check_constraints(
    catalog: DataFrame, analytics: DataFrame, inventory: DataFrame, students: DataFrame,
    loans: DataFrame, ratings: DataFrame, lo: int = 1, hi: int = 5,
) -> DataFrame:
    """All violations of the operational tables and the ratings log.

    A rating is named ``book_id:user_id``, which is null when either is.
    """
    book, key = {"book_id": (catalog, "book_id")}, {"book_id": "primary_key"}
    tables = [
        TableRules("book_catalog", catalog, F.col("book_id"), key, ("title", "authors")),
        TableRules("book_analytics", analytics, F.col("book_id"), key, parents=book),
        TableRules("inventory", inventory, F.col("book_id"), key, parents=book),
        TableRules("students", students, F.col("student_id"), {"student_id": "primary_key", "email": "unique"}, ("full_name", "email")),
        TableRules("loans", loans, F.col("loan_id"), {"loan_id": "primary_key"}, ("student_id", "book_id", "borrow_date", "due_date"),
                   {"student_id": (students, "student_id")} | book),
        TableRules("ratings", ratings, F.concat(F.col("book_id").cast("string"), F.lit(":"), F.col("user_id").cast("string")),
                   ranges={"rating": (lo, hi)}),
    ]
    parts = [row_violations(t) for t in tables] + [repeated_values(t) for t in tables if t.unique]
    return reduce(DataFrame.unionByName, parts)


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count."""
    out = None
    for name, df in tables.items():
        row = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count").cast("long")
        )
        out = row if out is None else out.unionByName(row)
    return out
