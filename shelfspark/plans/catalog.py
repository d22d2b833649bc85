"""Catalog queries: sync feed, popularity tiers, book records, search and stock views.

Each public function takes ``(spark, data_dir)``; parameters default to the
library's usual settings (snapshot date 2026-02-01).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators import catalog as cat
from shelfspark.operators import circulation as circ
from shelfspark.operators import sync
from shelfspark.operators.cleaning import clean_to_read, normalize_catalog_feed as _normalize
from shelfspark.session import new_output_dir
from shelfspark.sources import files
from shelfspark.sources.tables import Tables

SNAPSHOT_DATE = "2026-02-01"


def normalize_catalog_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return _normalize(Tables(spark, data_dir).books)


def top_tag_names(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return cat.top_tag_names(t.book_tags, t.tags)


def catalog_feed_of(t: Tables, exact: bool = True) -> DataFrame:
    return cat.catalog_analytics_feed(t.books, t.tags, t.book_tags, t.to_read, exact=exact)


def catalog_analytics_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_feed_of(Tables(spark, data_dir))


def global_popularity_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return cat.global_popularity_tiers(t.book_catalog, clean_to_read(t.to_read), exact=True)


def global_popularity_tiers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return cat.global_popularity_tiers(t.book_catalog, clean_to_read(t.to_read), exact=False)


def sync_snapshots(t: Tables, out: str, as_of=SNAPSHOT_DATE) -> dict[str, DataFrame]:
    """Write the synced catalog, analytics and inventory under ``out`` and return them as written."""
    feed = files.read_table(t.spark, _write(catalog_feed_of(t), f"{out}/catalog_feed"))
    parts = {
        "book_catalog": sync.sync_catalog(t.book_catalog, feed, as_of),
        "book_analytics": sync.sync_analytics(t.book_analytics, feed, as_of),
        "inventory": sync.sync_inventory(t.inventory, feed, as_of),
    }
    return {name: files.read_table(t.spark, _write(df, f"{out}/{name}")) for name, df in parts.items()}


def _write(df: DataFrame, path: str) -> str:
    files.write_table(df, path)
    return path


def sync_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_output_dir(spark, "sync_catalog")
    return sync_snapshots(Tables(spark, data_dir), out)["book_catalog"]


def book_view(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return cat.book_view(t.book_catalog, t.book_analytics, t.inventory)


SEARCH_TEXT = "  Kel "


def search_books(spark: SparkSession, data_dir: str, text: str = SEARCH_TEXT) -> DataFrame:
    return cat.search(Tables(spark, data_dir).book_catalog, text).select("book_id", "title", "authors")


def page_books(
    spark: SparkSession, data_dir: str, text: str = "ka", page_no: int = 2, page_size: int = 50
) -> DataFrame:
    return cat.page(book_view(spark, data_dir), text, page_no, page_size)


def lookup_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book record of every book id in the loan history; unknown ids are flagged."""
    t = Tables(spark, data_dir)
    keys = t.loans.select("book_id").distinct()
    view = cat.book_view(t.book_catalog, t.book_analytics, t.inventory).select(
        "book_id", "title", "global_popularity_level", "available_quantity"
    ).withColumn("found", F.lit(True))
    return keys.join(view, "book_id", "left").select(
        "book_id", F.coalesce("found", F.lit(False)).alias("found"), "title",
        "global_popularity_level", "available_quantity",
    )


def hybrid_dataset_of(t: Tables) -> DataFrame:
    return cat.hybrid_dataset(t.book_catalog, t.book_analytics, t.inventory)


def build_hybrid_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the demand training table as CSV with its summary beside it; return the table."""
    out = out_dir or new_output_dir(spark, "hybrid_dataset")
    ds = hybrid_dataset_of(Tables(spark, data_dir))
    files.write_table(ds, f"{out}/hybrid_dataset_parquet")
    written = files.read_table(spark, f"{out}/hybrid_dataset_parquet")
    files.write_csv(written, f"{out}/hybrid_dataset")
    files.write_json_lines(cat.hybrid_summary(written).coalesce(1), f"{out}/hybrid_summary")
    return written


def hybrid_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.hybrid_summary(hybrid_dataset_of(Tables(spark, data_dir)))


def stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return circ.stock_alerts(t.book_catalog, t.book_analytics, t.inventory)


def lowest_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return circ.lowest_stock(t.book_catalog, t.book_analytics, t.inventory)


def top_popular_books(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return circ.top_popular(t.book_catalog, t.book_analytics)


def top_borrowed_books(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return circ.top_borrowed(t.book_catalog, t.loans)


# ---------------------------------------------------------------------------
# Plain-SQL statements of the same results.

NORMALIZE_CATALOG_FEED_SQL = """
SELECT id AS book_id, book_id AS goodreads_book_id, best_book_id, work_id, isbn, isbn13,
  CASE WHEN title IS NULL OR title = '' THEN 'Sans titre' ELSE title END AS title,
  CASE WHEN authors IS NULL OR authors = '' THEN 'Inconnu' ELSE authors END AS authors,
  coalesce(CAST(trunc(original_publication_year) AS INTEGER), 0) AS publication_year, language_code,
  coalesce(average_rating, 0.0) AS average_rating, coalesce(ratings_count, 0) AS ratings_count,
  coalesce(work_ratings_count, 0) AS work_ratings_count,
  coalesce(work_text_reviews_count, 0) AS work_text_reviews_count, image_url, small_image_url
FROM books
"""

TOP_TAG_NAMES_SQL = """
WITH named AS (
  SELECT tag_id, min(lower(trim(tag_name, ' '))) AS tag_name FROM tags
  WHERE tag_id IS NOT NULL GROUP BY tag_id HAVING min(lower(trim(tag_name, ' '))) IS NOT NULL
), ranked AS (
  SELECT goodreads_book_id, tag_id, row_number() OVER (PARTITION BY goodreads_book_id
    ORDER BY coalesce("count", 0) DESC, tag_id ASC NULLS LAST) AS rk
  FROM book_tags WHERE goodreads_book_id IS NOT NULL
)
SELECT r.goodreads_book_id,
  coalesce(list(n.tag_name ORDER BY r.rk) FILTER (WHERE n.tag_name IS NOT NULL), []) AS top_tags
FROM ranked r LEFT JOIN named n USING (tag_id)
WHERE r.rk <= 8
GROUP BY r.goodreads_book_id
"""

GLOBAL_POPULARITY_TIERS_SQL = """
WITH tr AS (
  SELECT book_id, count(*) AS n FROM (SELECT DISTINCT user_id, book_id FROM to_read
    WHERE user_id IS NOT NULL AND book_id IS NOT NULL) GROUP BY book_id
), s AS (
  SELECT c.book_id, coalesce(tr.n, 0) AS to_read_count,
    100 * coalesce(c.average_rating, 0) + 1200 * ln(1 + coalesce(c.ratings_count, 0))
    + 800 * ln(1 + coalesce(c.work_ratings_count, 0)) + 500 * ln(1 + coalesce(tr.n, 0))
      AS global_popularity_score
  FROM book_catalog c LEFT JOIN tr USING (book_id)
), q AS (
  SELECT quantile_cont(global_popularity_score, 0.8) AS c80,
         quantile_cont(global_popularity_score, 0.97) AS c97 FROM s
)
SELECT book_id, to_read_count, global_popularity_score,
  CASE WHEN global_popularity_score >= c97 THEN 'élevée'
       WHEN global_popularity_score >= c80 THEN 'moyenne' ELSE 'faible' END AS global_popularity_level
FROM s, q
"""

BOOK_VIEW_SQL = """
SELECT c.book_id, c.title, c.authors, c.publication_year, c.language_code, c.average_rating,
  c.ratings_count, coalesce(a.global_popularity_score, 0.0) AS global_popularity_score,
  coalesce(a.global_popularity_level, 'faible') AS global_popularity_level,
  coalesce(a.to_read_count, 0) AS to_read_count, coalesce(a.tag_count, 0) AS tag_count,
  coalesce(CASE WHEN json_valid(a.top_tags_json) AND json_type(a.top_tags_json) = 'ARRAY'
                THEN CAST(a.top_tags_json AS VARCHAR[]) END, []) AS top_tags,
  coalesce(a.local_loan_count, 0) AS local_loan_count,
  coalesce(a.local_active_loan_count, 0) AS local_active_loan_count,
  coalesce(a.local_late_count, 0) AS local_late_count,
  coalesce(a.demand_score, 0.0) AS demand_score, coalesce(a.recommended_stock, 0) AS recommended_stock,
  coalesce(i.quantity, 0) AS quantity, coalesce(i.available_quantity, 0) AS available_quantity,
  i.shelf_location
FROM book_catalog c LEFT JOIN book_analytics a USING (book_id) LEFT JOIN inventory i USING (book_id)
"""

SEARCH_BOOKS_SQL = """
SELECT book_id, title, authors FROM book_catalog
WHERE lower(title) LIKE '%kel%' OR lower(authors) LIKE '%kel%'
"""

PAGE_BOOKS_SQL = f"""
WITH m AS (
  SELECT * FROM ({BOOK_VIEW_SQL}) WHERE lower(title) LIKE '%ka%' OR lower(authors) LIKE '%ka%'
), o AS (
  SELECT row_number() OVER (ORDER BY ratings_count DESC, title, book_id) AS position, *,
    count(*) OVER () AS total FROM m
)
SELECT position, book_id, title, authors, ratings_count, available_quantity, total
FROM o WHERE position BETWEEN 51 AND 100
"""

LOOKUP_BOOKS_SQL = """
SELECT k.book_id, c.book_id IS NOT NULL AS found, c.title,
  CASE WHEN c.book_id IS NOT NULL THEN coalesce(a.global_popularity_level, 'faible') END
    AS global_popularity_level,
  CASE WHEN c.book_id IS NOT NULL THEN coalesce(i.available_quantity, 0) END AS available_quantity
FROM (SELECT DISTINCT book_id FROM loans) k
LEFT JOIN book_catalog c USING (book_id)
LEFT JOIN book_analytics a ON a.book_id = c.book_id
LEFT JOIN inventory i ON i.book_id = c.book_id
"""

HYBRID_DATASET_SQL = """
SELECT c.book_id, c.title, c.authors, c.publication_year, c.language_code, c.average_rating,
  c.ratings_count, coalesce(c.work_ratings_count, 0) AS work_ratings_count,
  coalesce(a.global_popularity_score, 0.0) AS global_popularity_score,
  coalesce(a.global_popularity_level, 'faible') AS global_popularity_level,
  coalesce(a.to_read_count, 0) AS to_read_count, coalesce(a.tag_count, 0) AS tag_count,
  coalesce(a.top_tags_json, '[]') AS top_tags_json,
  coalesce(a.local_loan_count, 0) AS local_loan_count,
  coalesce(a.local_active_loan_count, 0) AS local_active_loan_count,
  coalesce(a.local_late_count, 0) AS local_late_count,
  coalesce(a.demand_score, 0.0) AS demand_score, coalesce(a.recommended_stock, 0) AS recommended_stock,
  coalesce(i.quantity, 0) AS quantity, coalesce(i.available_quantity, 0) AS available_quantity
FROM book_catalog c LEFT JOIN book_analytics a USING (book_id) LEFT JOIN inventory i USING (book_id)
"""

HYBRID_SUMMARY_SQL = f"""
SELECT count(*) AS rows, count(*) FILTER (WHERE local_loan_count > 0) AS books_with_local_loans,
  CAST(coalesce(sum(local_loan_count), 0) AS BIGINT) AS total_local_loans,
  coalesce(avg(global_popularity_score), 0.0) AS avg_global_popularity,
  coalesce(avg(demand_score), 0.0) AS avg_demand_score
FROM ({HYBRID_DATASET_SQL})
"""

STOCK_ALERTS_SQL = f"""
SELECT v.book_id, v.title, v.quantity, v.available_quantity, v.shelf_location,
  v.global_popularity_level, v.recommended_stock
FROM ({BOOK_VIEW_SQL}) v JOIN inventory i USING (book_id)
WHERE i.available_quantity IS NOT NULL AND i.available_quantity <= 1
"""

LOWEST_STOCK_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY available_quantity, title, book_id) AS INTEGER) AS rank,
  book_id, title, available_quantity, global_popularity_level, recommended_stock,
  CASE WHEN available_quantity <= 0 THEN 'rupture' ELSE 'faible' END AS alert_level
FROM ({STOCK_ALERTS_SQL}) ORDER BY rank LIMIT 10
"""

TOP_POPULAR_BOOKS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY a.global_popularity_score DESC NULLS LAST, c.title, c.book_id)
  AS INTEGER) AS rank, c.book_id, c.title, c.authors, a.global_popularity_score, a.global_popularity_level
FROM book_catalog c JOIN book_analytics a USING (book_id) ORDER BY rank LIMIT 5
"""

TOP_BORROWED_BOOKS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY l.n DESC, c.title, c.book_id) AS INTEGER) AS rank,
  c.book_id, c.title, l.n AS loan_count
FROM (SELECT book_id, count(*) AS n FROM loans GROUP BY book_id) l JOIN book_catalog c USING (book_id)
ORDER BY rank LIMIT 10
"""
