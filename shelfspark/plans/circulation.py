"""Circulation queries: loan statistics, refreshed snapshots, dashboards and health checks.

Each public function takes ``(spark, data_dir)``. Dates default to the
snapshot date 2026-02-01. Functions that produce a new snapshot also write it
to a fresh location (never over the input).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.dates import date_lit
from shelfspark.operators import circulation as circ
from shelfspark.operators import constraints, rankings, stats
from shelfspark.operators.onerow import long_form
from shelfspark.schemas import OPERATIONAL
from shelfspark.session import new_output_dir
from shelfspark.sources import files
from shelfspark.sources.tables import Tables

AS_OF = "2026-02-01"
RECENT_SINCE = "2026-01-25"


def loan_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.loan_stats(Tables(spark, data_dir).loans)


def refresh_local_analytics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite every catalog book's loan analytics; write the snapshot to a new location."""
    t = Tables(spark, data_dir)
    out = out_dir or new_output_dir(spark, "refresh_local_analytics")
    fresh = circ.refresh_local_analytics(t.book_catalog, t.book_analytics, t.loans)
    files.write_table(fresh, f"{out}/book_analytics")
    return files.read_table(spark, f"{out}/book_analytics")


def refresh_local_analytics_recent(
    spark: SparkSession, data_dir: str, since: str = RECENT_SINCE, out_dir: str | None = None
) -> DataFrame:
    """Refresh only books borrowed since ``since``; every other analytics row is kept as is."""
    t = Tables(spark, data_dir)
    out = out_dir or new_output_dir(spark, "refresh_local_analytics_recent")
    changed = t.loans.filter(F.col("borrow_date") >= date_lit(since)).select("book_id").distinct()
    fresh = circ.refresh_local_analytics(t.book_catalog, t.book_analytics, t.loans, books=changed)
    files.write_table(fresh, f"{out}/book_analytics")
    return files.read_table(spark, f"{out}/book_analytics").select(
        "book_id", "local_loan_count", "local_active_loan_count", "local_late_count",
        "demand_score", "recommended_stock", "global_popularity_score",
    )


def recompute_availability(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    out = out_dir or new_output_dir(spark, "recompute_availability")
    fresh = circ.recompute_availability(t.inventory, t.loans)
    files.write_table(fresh.drop("open_loans"), f"{out}/inventory")
    return fresh.select("book_id", "quantity", "open_loans", "available_quantity", "shelf_location")


def mark_overdue_loans(spark: SparkSession, data_dir: str, as_of: str = AS_OF, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, data_dir)
    out = out_dir or new_output_dir(spark, "mark_overdue_loans")
    marked = circ.mark_overdue(t.loans, as_of)
    files.write_table(marked, f"{out}/loans_marked")
    written = files.read_table(spark, f"{out}/loans_marked")
    files.write_table(written.drop("changed"), f"{out}/loans")
    return written.select("loan_id", "status", "changed")


def overdue_loans(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    return circ.overdue_loans(t.loans, t.students, t.book_catalog, as_of)


def loan_details(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return circ.loan_details(t.loans, t.students, t.book_catalog)


def recent_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return circ.recent_loans(loan_details(spark, data_dir))


def student_loan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return circ.student_loan_counts(t.students, t.loans)


def loan_status_breakdown(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return circ.loan_status_breakdown(Tables(spark, data_dir).loans, as_of)


def librarian_kpis(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    t = Tables(spark, data_dir)
    return circ.librarian_kpis(t.book_catalog, t.inventory, t.students, t.loans, as_of)


def library_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return circ.library_summary(t.book_catalog, t.inventory, t.students, t.loans)


def librarian_dashboard_of(t: Tables, as_of: str = AS_OF, loans: DataFrame | None = None,
                           inventory: DataFrame | None = None) -> DataFrame:
    """All librarian dashboard sections as (section, position, item, value) rows."""
    loans = t.loans if loans is None else loans
    inventory = t.inventory if inventory is None else inventory
    kpis = long_form(circ.librarian_kpis(t.book_catalog, inventory, t.students, loans, as_of),
                     circ.KPI_COLUMNS, "kpis")
    status = long_form(circ.loan_status_counts(loans, as_of), list(circ.LOAN_STATUSES), "status")

    def listed(df: DataFrame, section: str, item: str, value: str) -> DataFrame:
        return df.select(
            F.lit(section).alias("section"), F.col("rank").cast("int").alias("position"),
            F.col(item).cast("string").alias("item"), F.col(value).cast("bigint").alias("value"),
        )

    top = listed(circ.top_borrowed(t.book_catalog, loans), "top_borrowed", "book_id", "loan_count")
    low = listed(circ.lowest_stock(t.book_catalog, t.book_analytics, inventory), "lowest_stock",
                 "book_id", "available_quantity")
    late = rankings.top_k(circ.overdue_loans(loans, t.students, t.book_catalog, as_of),
                          [F.col("loan_id").asc()], 10)
    overdue = listed(late, "overdue", "loan_id", "days_late")
    return kpis.unionByName(status).unionByName(top).unionByName(low).unionByName(overdue)


def librarian_dashboard(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    return librarian_dashboard_of(Tables(spark, data_dir), as_of)


def public_dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    summary = long_form(
        circ.library_summary(t.book_catalog, t.inventory, t.students, t.loans),
        circ.SUMMARY_COLUMNS, "summary", value_type="double",
    ).select("section", "position", "item", F.lit(None).cast("bigint").alias("book_id"), "value")

    def listed(df: DataFrame, section: str, value: str) -> DataFrame:
        return df.select(
            F.lit(section).alias("section"), F.col("rank").cast("int").alias("position"),
            F.col("title").alias("item"), F.col("book_id").cast("bigint").alias("book_id"),
            F.col(value).cast("double").alias("value"),
        )

    top = listed(circ.top_borrowed(t.book_catalog, t.loans, 5), "top_borrowed", "loan_count")
    pop = listed(circ.top_popular(t.book_catalog, t.book_analytics, 5), "top_popular", "global_popularity_score")
    return summary.unionByName(top).unionByName(pop)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return constraints.check_constraints(
        t.book_catalog, t.book_analytics, t.inventory, t.students, t.loans, t.ratings
    )


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return constraints.table_counts({name: getattr(t, name) for name in OPERATIONAL})


# ---------------------------------------------------------------------------
# Plain-SQL statements of the same results.

LOAN_STATS_SQL = """
SELECT book_id, count(*) AS local_loan_count,
  count(*) FILTER (WHERE return_date IS NULL) AS local_active_loan_count,
  count(*) FILTER (WHERE status = 'LATE') AS local_late_count
FROM loans GROUP BY book_id
"""

REFRESH_LOCAL_ANALYTICS_SQL = f"""
WITH ls AS ({LOAN_STATS_SQL}),
fresh AS (
  SELECT c.book_id,
    CASE WHEN a.book_id IS NULL THEN '[]' ELSE a.top_tags_json END AS top_tags_json,
    CASE WHEN a.book_id IS NULL THEN 0.0 ELSE a.global_popularity_score END AS global_popularity_score,
    CASE WHEN a.book_id IS NULL THEN 'faible' ELSE a.global_popularity_level END AS global_popularity_level,
    CASE WHEN a.book_id IS NULL THEN 0.0 ELSE a.avg_user_rating END AS avg_user_rating,
    CASE WHEN a.book_id IS NULL THEN 0 ELSE a.to_read_count END AS to_read_count,
    CASE WHEN a.book_id IS NULL THEN 0 ELSE a.tag_count END AS tag_count,
    coalesce(ls.local_loan_count, 0) AS local_loan_count,
    coalesce(ls.local_active_loan_count, 0) AS local_active_loan_count,
    coalesce(ls.local_late_count, 0) AS local_late_count,
    a.last_sync_at
  FROM book_catalog c LEFT JOIN book_analytics a USING (book_id) LEFT JOIN ls USING (book_id)
)
SELECT book_id, top_tags_json, global_popularity_score, global_popularity_level, avg_user_rating,
  to_read_count, tag_count, local_loan_count, local_active_loan_count, local_late_count,
  coalesce(global_popularity_score, 0) + 120 * local_loan_count - 30 * local_late_count AS demand_score,
  CAST(greatest(2, least(12, floor(local_loan_count / 3) + 2)) AS BIGINT) AS recommended_stock,
  last_sync_at
FROM fresh
UNION ALL
SELECT * FROM book_analytics WHERE book_id NOT IN (SELECT book_id FROM book_catalog)
"""

RECOMPUTE_AVAILABILITY_SQL = """
SELECT i.book_id, i.quantity, coalesce(o.n, 0) AS open_loans,
  greatest(coalesce(i.quantity, 0) - coalesce(o.n, 0), 0) AS available_quantity, i.shelf_location
FROM inventory i LEFT JOIN
  (SELECT book_id, count(*) AS n FROM loans WHERE return_date IS NULL GROUP BY book_id) o USING (book_id)
"""

MARK_OVERDUE_LOANS_SQL = """
SELECT loan_id, new_status AS status, new_status IS DISTINCT FROM status AS changed FROM (
  SELECT *, CASE WHEN return_date IS NULL AND due_date < DATE '2026-02-01' THEN 'LATE' ELSE status END
    AS new_status FROM loans)
"""

OVERDUE_LOANS_SQL = """
SELECT l.loan_id, l.student_id, l.book_id, coalesce(s.full_name, 'Étudiant inconnu') AS student_name,
  coalesce(c.title, 'Livre inconnu') AS book_title, l.due_date,
  CAST(DATE '2026-02-01' - l.due_date AS INTEGER) AS days_late
FROM loans l LEFT JOIN students s USING (student_id) LEFT JOIN book_catalog c ON c.book_id = l.book_id
WHERE l.return_date IS NULL AND l.due_date < DATE '2026-02-01'
"""

LOAN_DETAILS_SQL = """
SELECT l.loan_id, l.student_id, l.book_id, l.borrow_date, l.due_date, l.return_date, l.status,
  s.full_name AS student_name, c.title AS book_title
FROM loans l LEFT JOIN students s USING (student_id) LEFT JOIN book_catalog c ON c.book_id = l.book_id
"""

RECENT_LOANS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY borrow_date DESC, loan_id DESC) AS INTEGER) AS rank,
  loan_id, borrow_date, due_date, status, student_name, book_title
FROM ({LOAN_DETAILS_SQL}) ORDER BY rank LIMIT 100
"""

STUDENT_LOAN_COUNTS_SQL = """
SELECT s.student_id, s.full_name, coalesce(n, 0) AS loans_count
FROM students s LEFT JOIN (SELECT student_id, count(*) AS n FROM loans GROUP BY student_id) l USING (student_id)
"""

LOAN_STATUS_BREAKDOWN_SQL = """
SELECT 'BORROWED' AS status, count(*) FILTER (WHERE return_date IS NULL AND NOT due_date < DATE '2026-02-01')
  AS "count" FROM loans
UNION ALL SELECT 'LATE', count(*) FILTER (WHERE return_date IS NULL AND due_date < DATE '2026-02-01') FROM loans
UNION ALL SELECT 'RETURNED', count(*) FILTER (WHERE return_date IS NOT NULL) FROM loans
"""

LIBRARIAN_KPIS_SQL = """
SELECT (SELECT count(*) FROM book_catalog) AS total_book_titles,
  (SELECT CAST(coalesce(sum(quantity), 0) AS BIGINT) FROM inventory) AS total_book_copies,
  (SELECT CAST(coalesce(sum(available_quantity), 0) AS BIGINT) FROM inventory) AS available_books,
  greatest((SELECT CAST(coalesce(sum(quantity), 0) AS BIGINT) FROM inventory)
    - (SELECT CAST(coalesce(sum(available_quantity), 0) AS BIGINT) FROM inventory), 0) AS borrowed_books,
  (SELECT count(*) FROM loans) AS total_loans,
  (SELECT count(*) FROM loans WHERE return_date IS NULL) AS active_loans,
  (SELECT count(*) FROM loans WHERE return_date IS NOT NULL) AS returned_loans,
  (SELECT count(*) FROM loans WHERE return_date IS NULL AND due_date < DATE '2026-02-01') AS late_loans,
  (SELECT count(*) FROM students) AS total_students,
  (SELECT count(*) FROM inventory WHERE available_quantity <= 1) AS low_stock_books,
  (SELECT count(*) FROM inventory WHERE available_quantity <= 0) AS out_of_stock_books
"""

LIBRARY_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM book_catalog) AS catalog_books,
  (SELECT count(*) FROM inventory) AS stocked_titles,
  (SELECT CAST(coalesce(sum(quantity), 0) AS BIGINT) FROM inventory) AS total_copies,
  (SELECT CAST(coalesce(sum(available_quantity), 0) AS BIGINT) FROM inventory) AS available_copies,
  greatest((SELECT CAST(coalesce(sum(quantity), 0) AS BIGINT) FROM inventory)
    - (SELECT CAST(coalesce(sum(available_quantity), 0) AS BIGINT) FROM inventory), 0) AS borrowed_copies,
  (SELECT count(*) FROM students) AS students,
  (SELECT count(*) FROM loans) AS total_loans,
  (SELECT count(*) FROM loans WHERE return_date IS NULL) AS active_loans
"""

TABLE_COUNTS_SQL = """
SELECT 'book_catalog' AS table_name, count(*) AS row_count FROM book_catalog
UNION ALL SELECT 'book_analytics', count(*) FROM book_analytics
UNION ALL SELECT 'inventory', count(*) FROM inventory
UNION ALL SELECT 'students', count(*) FROM students
UNION ALL SELECT 'loans', count(*) FROM loans
"""


def _repeated_sql(table: str, column: str, rule: str = "primary_key") -> str:
    return (f"SELECT '{table}', '{rule}', '{column}', CAST({column} AS VARCHAR), CAST({column} AS VARCHAR) FROM {table} "
            f"WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1")


def _null_sql(table: str, key: str, column: str) -> str:
    return f"SELECT '{table}', 'not_null', '{column}', CAST({key} AS VARCHAR), NULL FROM {table} WHERE {column} IS NULL"


def _dangling_sql(table: str, key: str, column: str, parent: str) -> str:
    return (f"SELECT '{table}', 'foreign_key', '{column}', CAST({key} AS VARCHAR), CAST({column} AS VARCHAR) FROM {table} t "
            f"WHERE {column} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{column} = t.{column})")


CHECK_CONSTRAINTS_SQL = " UNION ALL ".join([
    *[_repeated_sql(t, "book_id") for t in ("book_catalog", "book_analytics", "inventory")],
    _repeated_sql("students", "student_id"), _repeated_sql("students", "email", "unique"), _repeated_sql("loans", "loan_id"),
    *[_null_sql("book_catalog", "book_id", c) for c in ("title", "authors")],
    *[_null_sql("students", "student_id", c) for c in ("full_name", "email")],
    *[_null_sql("loans", "loan_id", c) for c in ("student_id", "book_id", "borrow_date", "due_date")],
    _dangling_sql("loans", "loan_id", "student_id", "students"),
    *[_dangling_sql(t, key, "book_id", "book_catalog") for t, key in [("loans", "loan_id"), ("inventory", "book_id"), ("book_analytics", "book_id")]],
    "SELECT 'ratings', 'rating_range', 'rating', book_id || ':' || user_id, CAST(rating AS VARCHAR) FROM ratings "
    "WHERE rating IS NULL OR rating NOT BETWEEN 1 AND 5",
])
