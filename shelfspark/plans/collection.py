"""Collection queries: books by category, what to buy, and removal of students with their loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfspark.operators import collection
from shelfspark.session import new_output_dir
from shelfspark.sources import files
from shelfspark.sources.tables import Tables


def books_with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return collection.books_with_category(t.book_catalog, t.book_categories, t.categories, t.inventory)


def category_circulation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return collection.category_circulation(t.book_catalog, t.book_categories, t.categories, t.loans)


def purchase_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return collection.purchase_plan(t.book_catalog, t.inventory, t.loans)


def remove_students(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Outcomes of the deletions; the students and loans that are left are written as new snapshots beside them."""
    t = Tables(spark, data_dir)
    out = out_dir or new_output_dir(spark, "remove_students")
    files.write_table(collection.remove_students(t.student_edits, t.students, t.loans), f"{out}/outcomes")
    outcomes = files.read_table(spark, f"{out}/outcomes")
    gone = outcomes.where("outcome = 'accepted'").select("student_id")
    for name in ("students", "loans"):
        files.write_table(getattr(t, name).join(gone, "student_id", "left_anti").select(getattr(t, name).columns), f"{out}/{name}")
    return outcomes


BOOKS_WITH_CATEGORY_SQL = """
SELECT b.book_id, title, authors, isbn, m.category_id, c.name AS category_name, publication_year, average_rating,
  ratings_count, coalesce(quantity, 0) AS quantity, coalesce(available_quantity, 0) AS available_quantity
FROM book_catalog b LEFT JOIN book_categories m USING (book_id) LEFT JOIN categories c ON c.category_id = m.category_id
LEFT JOIN inventory i ON i.book_id = b.book_id
"""

CATEGORY_CIRCULATION_SQL = """
WITH books AS (
  SELECT b.book_id, c.category_id FROM book_catalog b LEFT JOIN book_categories m USING (book_id)
  LEFT JOIN categories c ON c.category_id = m.category_id),
groups AS (SELECT category_id, name FROM categories
  UNION ALL SELECT NULL, NULL WHERE EXISTS (SELECT 1 FROM books WHERE category_id IS NULL))
SELECT g.category_id, g.name AS category, count(DISTINCT b.book_id) AS "count", count(l.loan_id) AS loans_count,
  count(l.loan_id) FILTER (WHERE l.return_date IS NULL) AS active_loans_count
FROM groups g LEFT JOIN books b ON b.category_id IS NOT DISTINCT FROM g.category_id LEFT JOIN loans l ON l.book_id = b.book_id
GROUP BY g.category_id, g.name
"""

PURCHASE_PLAN_SQL = """
SELECT *, recommended_stock - quantity AS copies_to_buy FROM (
  SELECT b.book_id, title, coalesce(i.quantity, 0) AS quantity,
    greatest(2, least(12, (SELECT count(*) FROM loans l WHERE l.book_id = b.book_id) // 3 + 2)) AS recommended_stock
  FROM book_catalog b LEFT JOIN inventory i USING (book_id) WHERE b.is_active IS DISTINCT FROM false)
WHERE recommended_stock > quantity
"""

REMOVE_STUDENTS_SQL = """
WITH d AS (SELECT DISTINCT seq, student_id FROM student_edits WHERE op = 'delete'),
judged AS (SELECT *, CASE WHEN student_id IS NULL THEN 'missing_id'
  WHEN student_id NOT IN (SELECT student_id FROM students)
    OR row_number() OVER (PARTITION BY student_id ORDER BY seq) > 1 THEN 'unknown_student'
  ELSE 'accepted' END AS outcome FROM d)
SELECT seq, student_id, outcome, CASE WHEN outcome = 'accepted'
  THEN (SELECT count(*) FROM loans l WHERE l.student_id = judged.student_id) ELSE 0 END AS removed_loans FROM judged
"""
