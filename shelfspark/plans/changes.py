"""Circulation change batches: validation, checkouts, returns and stock updates.

Each job reads the operational snapshot and the command feed of a data
folder, returns one outcome row per distinct command, and writes the new
snapshots (loans, inventory and refreshed loan analytics of the books it
touched) to a fresh location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators import changes
from shelfspark.operators.circulation import refresh_local_analytics
from shelfspark.session import new_output_dir
from shelfspark.sources import files
from shelfspark.sources.tables import Tables


def _write(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    files.write_table(df, path)
    return files.read_table(spark, path)


def validate_commands(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flag malformed commands; write the quarantine and the de-duplicated valid feed."""
    out = out_dir or new_output_dir(spark, "validate_commands")
    checked = _write(spark, changes.validate_commands(Tables(spark, data_dir).commands), f"{out}/checked")
    files.write_table(checked.filter(~F.col("valid")), f"{out}/quarantine")
    files.write_table(checked.filter(F.col("valid")).drop("valid", "reason"), f"{out}/commands_valid")
    return checked.select("seq", "op", "valid", "reason")


def _refresh_touched(spark, t: Tables, loans: DataFrame, touched: DataFrame, out: str) -> None:
    fresh = refresh_local_analytics(t.book_catalog, t.book_analytics, loans, books=touched)
    files.write_table(fresh, f"{out}/book_analytics")


def apply_checkouts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_output_dir(spark, "apply_checkouts")
    t = Tables(spark, data_dir)
    res = changes.apply_checkouts(t.commands, t.students, t.book_catalog, t.inventory, t.loans)
    outcomes = _write(spark, res.outcomes, f"{out}/outcomes")
    loans = _write(spark, res.loans, f"{out}/loans")
    files.write_table(res.inventory, f"{out}/inventory")
    touched = outcomes.filter(F.col("outcome") == "accepted").select("book_id")
    _refresh_touched(spark, t, loans, touched, out)
    return outcomes


def apply_returns(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_output_dir(spark, "apply_returns")
    t = Tables(spark, data_dir)
    res = changes.apply_returns(t.commands, t.loans, t.inventory)
    outcomes = _write(spark, res.outcomes, f"{out}/outcomes")
    loans = _write(spark, res.loans, f"{out}/loans")
    files.write_table(res.inventory, f"{out}/inventory")
    touched = outcomes.filter(F.col("outcome") == "accepted").select("book_id")
    _refresh_touched(spark, t, loans, touched, out)
    return outcomes


def apply_stock_updates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_output_dir(spark, "apply_stock_updates")
    t = Tables(spark, data_dir)
    res = changes.apply_stock_updates(t.commands, t.book_catalog, t.inventory, t.loans)
    outcomes = _write(spark, res.outcomes, f"{out}/outcomes")
    files.write_table(res.inventory, f"{out}/inventory")
    touched = outcomes.filter(F.col("outcome") == "accepted").select("book_id")
    _refresh_touched(spark, t, t.loans, touched, out)
    return outcomes


# ---------------------------------------------------------------------------
# Plain-SQL statements of the same outcomes.

VALIDATE_COMMANDS_SQL = """
SELECT seq, op, reason IS NULL AS valid, reason FROM (
  SELECT seq, op, CASE
    WHEN op IS NULL OR op NOT IN ('checkout', 'return', 'stock') THEN 'unknown_op'
    WHEN op IN ('checkout', 'stock') AND book_id IS NULL THEN 'missing_book'
    WHEN op = 'checkout' AND student_id IS NULL THEN 'missing_student'
    WHEN op IN ('checkout', 'return') AND loan_id IS NULL THEN 'missing_loan'
    WHEN op = 'stock' AND quantity IS NULL AND shelf_location IS NULL THEN 'empty_stock'
  END AS reason
  FROM (SELECT DISTINCT * FROM commands))
"""

APPLY_CHECKOUTS_SQL = """
WITH req AS (SELECT DISTINCT seq, ts, loan_id, student_id, book_id, days FROM commands WHERE op = 'checkout'),
checked AS (
  SELECT r.*, coalesce(i.available_quantity, 0) AS avail, CASE
    WHEN r.student_id IS NULL OR r.book_id IS NULL OR r.loan_id IS NULL THEN 'missing_id'
    WHEN r.student_id NOT IN (SELECT student_id FROM students WHERE student_id IS NOT NULL) THEN 'unknown_student'
    WHEN r.book_id NOT IN (SELECT book_id FROM book_catalog) THEN 'unknown_book'
    WHEN r.book_id NOT IN (SELECT book_id FROM inventory) THEN 'no_inventory'
  END AS reason
  FROM req r LEFT JOIN inventory i ON i.book_id = r.book_id
),
ranked AS (
  SELECT *, CASE WHEN reason IS NULL THEN
    row_number() OVER (PARTITION BY book_id, reason IS NULL ORDER BY seq) END AS pos FROM checked
),
decided AS (
  SELECT *, coalesce(reason, CASE WHEN pos > avail THEN 'no_copy' END, 'accepted') AS outcome,
    CAST(timezone('UTC', ts) AS DATE) AS d FROM ranked
)
SELECT seq, loan_id, student_id, book_id, outcome,
  CASE WHEN outcome = 'accepted' THEN d END AS borrow_date,
  CASE WHEN outcome = 'accepted' THEN d + coalesce(days, 14) END AS due_date
FROM decided
"""

APPLY_RETURNS_SQL = """
WITH req AS (SELECT DISTINCT seq, ts, loan_id FROM commands WHERE op = 'return'),
j AS (
  SELECT r.seq, r.ts, r.loan_id, l.book_id, l.loan_id IS NOT NULL AS known,
    l.return_date IS NOT NULL AS closed FROM req r LEFT JOIN loans l ON l.loan_id = r.loan_id
),
n AS (
  SELECT *, CASE WHEN loan_id IS NOT NULL AND known AND NOT closed THEN
    row_number() OVER (PARTITION BY loan_id, (loan_id IS NOT NULL AND known AND NOT closed) ORDER BY seq) END
    AS nth FROM j
)
SELECT seq, loan_id, book_id, outcome,
  CASE WHEN outcome = 'accepted' THEN CAST(timezone('UTC', ts) AS DATE) END AS return_date
FROM (SELECT *, CASE WHEN loan_id IS NULL THEN 'missing_id' WHEN NOT known THEN 'unknown_loan'
  WHEN closed OR nth > 1 THEN 'already_returned' ELSE 'accepted' END AS outcome FROM n)
"""

APPLY_STOCK_UPDATES_SQL = """
WITH req AS (SELECT DISTINCT seq, book_id, quantity, shelf_location FROM commands WHERE op = 'stock'),
j AS (
  SELECT r.*, CASE WHEN r.book_id IS NULL THEN 'missing_id'
    WHEN r.book_id NOT IN (SELECT book_id FROM book_catalog) THEN 'unknown_book' END AS reason
  FROM req r
),
last AS (
  SELECT book_id, arg_max(quantity, seq) FILTER (WHERE quantity IS NOT NULL) AS q,
    arg_max(shelf_location, seq) FILTER (WHERE shelf_location IS NOT NULL) AS shelf
  FROM j WHERE reason IS NULL GROUP BY book_id
),
open_loans AS (SELECT book_id, count(*) AS n FROM loans WHERE return_date IS NULL GROUP BY book_id),
upd AS (
  SELECT l.book_id,
    coalesce(l.q, CASE WHEN i.book_id IS NULL THEN 0 ELSE i.quantity END) AS quantity,
    CASE WHEN l.q IS NOT NULL THEN greatest(l.q - coalesce(o.n, 0), 0)
         WHEN i.book_id IS NULL THEN 0 ELSE i.available_quantity END AS available_quantity,
    coalesce(l.shelf, i.shelf_location) AS shelf_location
  FROM last l LEFT JOIN inventory i USING (book_id) LEFT JOIN open_loans o USING (book_id)
)
SELECT j.seq, j.book_id, coalesce(j.reason, 'accepted') AS outcome,
  CASE WHEN j.reason IS NULL THEN u.quantity END AS quantity,
  CASE WHEN j.reason IS NULL THEN u.available_quantity END AS available_quantity,
  CASE WHEN j.reason IS NULL THEN u.shelf_location END AS shelf_location
FROM j LEFT JOIN upd u ON u.book_id = j.book_id
"""
