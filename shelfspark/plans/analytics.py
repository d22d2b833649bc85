"""Batch analytics over the ratings corpus: clean tables, statistics, rankings and reports.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame.
Functions that must also persist their result take an optional ``out_dir``;
without one they write to a fresh folder under the session's output root.
The ``*_SQL`` constants state the same results in plain SQL over the raw
tables and serve as independent checks of the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.scores import LEVELS
from shelfspark.operators import rankings, stats
from shelfspark.operators.ml import POPULARITY_FEATURES
from shelfspark.operators.onerow import side_by_side
from shelfspark.plans.corpus import Corpus
from shelfspark.session import new_output_dir
from shelfspark.sources import files


def clean_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).books


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).ratings


def clean_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).tags


def clean_book_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).book_tags


def clean_to_read(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).to_read


def rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.rating_stats(Corpus(spark, data_dir).ratings)


def to_read_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.to_read_stats(Corpus(spark, data_dir).to_read)


def tag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.tag_stats(Corpus(spark, data_dir).book_tags)


def tag_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).tag_usage


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).user_profiles


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.rating_distribution(Corpus(spark, data_dir).ratings)


def rating_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.rating_reach(Corpus(spark, data_dir).raw.ratings)


def rating_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.rating_reach_approx(Corpus(spark, data_dir).raw.ratings)


def to_read_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.to_read_reach(Corpus(spark, data_dir).raw.to_read)


def corpus_totals_of(c: Corpus) -> DataFrame:
    """One row of corpus totals; each part is one aggregate over its own table."""
    return side_by_side(
        [
            ("total_books", c.enriched.agg(F.count(F.lit(1)))),
            ("total_ratings", c.ratings.agg(F.count(F.lit(1)))),
            ("total_users", c.ratings.agg(F.countDistinct("user_id"))),
            ("total_to_read", c.to_read.agg(F.count(F.lit(1)))),
            ("total_tags_used", c.tag_usage.agg(F.count(F.lit(1)))),
        ]
    )


def corpus_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_totals_of(Corpus(spark, data_dir))


def top_rated_books_of(c: Corpus, k: int = 50) -> DataFrame:
    order = [F.col("rating_count").desc(), F.col("avg_user_rating").desc(), F.col("book_id").asc()]
    return rankings.top_k(c.enriched, order, k).select(
        "rank", "book_id", "title", "authors", "rating_count", "avg_user_rating"
    )


def top_rated_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_rated_books_of(Corpus(spark, data_dir))


def top_tags_of(c: Corpus, k: int = 50) -> DataFrame:
    order = [F.col("usage_count").desc(), F.col("tag_name").asc_nulls_last()]
    return rankings.top_k(c.tag_usage, order, k).select("rank", "tag_name", "usage_count")


def top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_tags_of(Corpus(spark, data_dir))


def top_raters_of(c: Corpus, k: int = 50) -> DataFrame:
    order = [F.col("ratings_given").desc(), F.col("user_id").asc()]
    return rankings.top_k(c.user_profiles, order, k).select(
        "rank", "user_id", "ratings_given", "avg_rating_given"
    )


def top_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_raters_of(Corpus(spark, data_dir))


def popularity_level_distribution_of(ml_dataset: DataFrame) -> DataFrame:
    return ml_dataset.groupBy("popularity_level").agg(F.count(F.lit(1)).alias("count"))


def popularity_level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return popularity_level_distribution_of(Corpus(spark, data_dir).ml_dataset)


def enrich_books(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write enriched books, tag usage and user profiles; return the enriched books as written."""
    out = out_dir or new_output_dir(spark, "enrich_books")
    c = Corpus(spark, data_dir)
    files.write_table(c.enriched, f"{out}/books_enriched")
    files.write_table(c.tag_usage, f"{out}/tag_usage")
    files.write_table(c.user_profiles, f"{out}/user_profiles")
    return files.read_table(spark, f"{out}/books_enriched")


def build_ml_popularity_dataset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the labelled training dataset as Parquet and as CSV; return the Parquet copy."""
    out = out_dir or new_output_dir(spark, "ml_popularity_dataset")
    ds = Corpus(spark, data_dir).ml_dataset
    files.write_table(ds, f"{out}/ml_popularity_dataset")
    written = files.read_table(spark, f"{out}/ml_popularity_dataset")
    files.write_csv(written, f"{out}/ml_popularity_dataset_csv")
    return written


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation between every two popularity-model features, nulls read as 0."""
    ds = Corpus(spark, data_dir).ml_dataset.fillna(0, subset=POPULARITY_FEATURES)
    return stats.correlation_matrix(ds, POPULARITY_FEATURES)


def book_tag_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).tag_weights


def recommendation_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).recommendation_catalog


def export_recommendation_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the nested catalog as JSON lines and return it as read back from the files."""
    out = out_dir or new_output_dir(spark, "recommendation_catalog")
    cat = Corpus(spark, data_dir).recommendation_catalog
    path = f"{out}/recommendation_catalog"
    files.write_json_lines(cat, path)
    return files.read_json_lines(spark, path, cat.schema).select(*cat.columns)


def dashboard_long_form(c: Corpus) -> DataFrame:
    """All six dashboard sections as (section, position, item, value) rows."""
    from shelfspark.operators.onerow import long_form

    totals = long_form(
        corpus_totals_of(c),
        ["total_books", "total_ratings", "total_users", "total_to_read", "total_tags_used"],
        "totals",
    )

    def ranked(df: DataFrame, section: str, item, value: str) -> DataFrame:
        return df.filter(F.col("rank") <= 10).select(
            F.lit(section).alias("section"),
            F.col("rank").cast("int").alias("position"),
            item.alias("item"),
            F.col(value).cast("bigint").alias("value"),
        )

    books = ranked(top_rated_books_of(c, 10), "top_books", F.col("book_id").cast("string"), "rating_count")
    tags = ranked(top_tags_of(c, 10), "top_tags", F.col("tag_name"), "usage_count")
    users = ranked(top_raters_of(c, 10), "top_users", F.col("user_id").cast("string"), "ratings_given")
    dist = rankings.top_k(stats.rating_distribution(c.ratings), [F.col("rating").asc()], None)
    ratings = dist.select(
        F.lit("ratings").alias("section"),
        F.col("rank").alias("position"),
        F.col("rating").cast("string").alias("item"),
        F.col("count").cast("bigint").alias("value"),
    )
    level_order = F.array_position(F.array(*[F.lit(x) for x in LEVELS]), F.col("popularity_level"))
    levels = rankings.top_k(
        popularity_level_distribution_of(c.ml_dataset).withColumn("_o", level_order),
        [F.col("_o").asc()],
        None,
    ).select(
        F.lit("levels").alias("section"),
        F.col("rank").alias("position"),
        F.col("popularity_level").alias("item"),
        F.col("count").cast("bigint").alias("value"),
    )
    return totals.unionByName(books).unionByName(tags).unionByName(ratings).unionByName(users).unionByName(levels)


DASHBOARD_SECTIONS = ["totals", "top_books", "top_tags", "ratings", "top_users", "levels"]


def export_dashboard_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the dashboard as one JSON document and return its entries in long form."""
    out = out_dir or new_output_dir(spark, "dashboard_summary")
    entries = dashboard_long_form(Corpus(spark, data_dir))
    files.write_table(entries, f"{out}/dashboard_entries")
    written = files.read_table(spark, f"{out}/dashboard_entries")
    files.write_report(written, f"{out}/dashboard_summary", DASHBOARD_SECTIONS)
    return written


REPORTS = ["top_books", "top_tags", "rating_distribution", "user_activity"]


def publish_reports_of(spark: SparkSession, c: Corpus, out: str) -> DataFrame:
    """Write the four CSV reports and count the data rows of each as written."""
    reports = {
        "top_books": top_rated_books_of(c),
        "top_tags": top_tags_of(c),
        "rating_distribution": stats.rating_distribution(c.ratings).orderBy("rating"),
        "user_activity": top_raters_of(c),
    }
    counts = []
    for name, df in reports.items():
        path = f"{out}/{name}"
        files.write_csv(df, path, single_file=True)
        back = files.read_csv_quoted(spark, path, df.schema)
        counts.append((name, back.agg(F.count(F.lit(1)))))
    row = side_by_side(counts)
    return row.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("report"), F.col(n).alias("rows_written")) for n in REPORTS])
        ).alias("r")
    ).select("r.report", F.col("r.rows_written").cast("bigint").alias("rows_written"))


def publish_analytics_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    out = out_dir or new_output_dir(spark, "analytics_reports")
    return publish_reports_of(spark, Corpus(spark, data_dir), out)


def top_by_engagement_of(features: DataFrame, k: int = 10) -> DataFrame:
    order = [
        F.col("spark_popularity_score").desc(),
        F.col("book_id").asc(),
        F.col("title").asc(),
    ]
    return rankings.top_k(features, order, k).select(
        "rank", "book_id", "title", "authors", "spark_ratings_count", "spark_to_read_count",
        "spark_popularity_score",
    )


def build_book_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the feature export as a folder of CSV parts and a run summary; return the features."""
    from shelfspark.operators.enrich import book_features

    out = out_dir or new_output_dir(spark, "book_features")
    c = Corpus(spark, data_dir)
    features = book_features(c.raw.books, c.raw.ratings, c.raw.to_read)
    files.write_table(features, f"{out}/book_features_parquet")
    written = files.read_table(spark, f"{out}/book_features_parquet")
    files.write_csv(written, f"{out}/book_features")
    summary = side_by_side(
        [
            ("books_rows", c.raw.books.agg(F.count(F.lit(1)))),
            ("ratings_rows", c.raw.ratings.agg(F.count(F.lit(1)))),
            ("to_read_rows", c.raw.to_read.agg(F.count(F.lit(1)))),
            ("output_rows", written.agg(F.count(F.lit(1)))),
        ]
    )
    files.write_json_lines(summary.coalesce(1), f"{out}/run_summary")
    return written


def top_by_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    from shelfspark.operators.enrich import book_features

    c = Corpus(spark, data_dir)
    return top_by_engagement_of(book_features(c.raw.books, c.raw.ratings, c.raw.to_read))


# ---------------------------------------------------------------------------
# Plain-SQL statements of the same results, over the raw tables by name.

CLEAN_RATINGS_SQL = """
SELECT DISTINCT book_id, user_id, rating FROM ratings
WHERE book_id IS NOT NULL AND user_id IS NOT NULL AND rating BETWEEN 1 AND 5
"""

CLEAN_TO_READ_SQL = """
SELECT DISTINCT user_id, book_id FROM to_read WHERE user_id IS NOT NULL AND book_id IS NOT NULL
"""

CLEAN_BOOK_TAGS_SQL = """
SELECT DISTINCT goodreads_book_id, tag_id, "count" FROM book_tags
WHERE goodreads_book_id IS NOT NULL AND tag_id IS NOT NULL
"""

CLEAN_TAGS_SQL = """
SELECT tag_id, coalesce(min(lower(trim(tag_name, ' '))), 'unknown') AS tag_name
FROM tags WHERE tag_id IS NOT NULL GROUP BY tag_id
"""

CLEAN_BOOKS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY
    book_id NULLS LAST, best_book_id NULLS LAST, work_id NULLS LAST, books_count NULLS LAST,
    isbn NULLS LAST, isbn13 NULLS LAST, authors NULLS LAST, original_publication_year NULLS LAST,
    original_title NULLS LAST, title NULLS LAST, language_code NULLS LAST, average_rating NULLS LAST,
    ratings_count NULLS LAST, work_ratings_count NULLS LAST, work_text_reviews_count NULLS LAST,
    ratings_1 NULLS LAST, ratings_2 NULLS LAST, ratings_3 NULLS LAST, ratings_4 NULLS LAST,
    ratings_5 NULLS LAST, image_url NULLS LAST, small_image_url NULLS LAST) AS rn
  FROM books WHERE id IS NOT NULL AND book_id IS NOT NULL
)
SELECT id, book_id, best_book_id, work_id, books_count, isbn, isbn13,
  coalesce(trim(authors, ' '), 'Inconnu') AS authors, original_publication_year, original_title,
  coalesce(trim(title, ' '), 'Sans titre') AS title,
  coalesce(lower(trim(language_code, ' ')), 'unknown') AS language_code,
  average_rating, ratings_count, work_ratings_count, work_text_reviews_count,
  ratings_1, ratings_2, ratings_3, ratings_4, ratings_5, image_url, small_image_url
FROM ranked WHERE rn = 1 AND average_rating IS NOT NULL AND ratings_count IS NOT NULL
"""

RATING_STATS_SQL = f"""
SELECT book_id, count(*) AS rating_count, avg(rating) AS avg_user_rating
FROM ({CLEAN_RATINGS_SQL}) GROUP BY book_id
"""

TO_READ_STATS_SQL = f"""
SELECT book_id, count(*) AS to_read_count FROM ({CLEAN_TO_READ_SQL}) GROUP BY book_id
"""

TAG_STATS_SQL = f"""
SELECT goodreads_book_id, count(*) AS tag_count FROM ({CLEAN_BOOK_TAGS_SQL}) GROUP BY goodreads_book_id
"""

TAG_USAGE_SQL = f"""
SELECT t.tag_name, count(*) AS usage_count
FROM ({CLEAN_BOOK_TAGS_SQL}) bt LEFT JOIN ({CLEAN_TAGS_SQL}) t USING (tag_id)
GROUP BY t.tag_name
"""

USER_PROFILES_SQL = f"""
SELECT user_id, count(*) AS ratings_given, avg(rating) AS avg_rating_given
FROM ({CLEAN_RATINGS_SQL}) GROUP BY user_id
"""

RATING_DISTRIBUTION_SQL = f"""
SELECT rating, count(*) AS "count" FROM ({CLEAN_RATINGS_SQL}) GROUP BY rating
"""

ENRICHED_BOOKS_SQL = f"""
SELECT b.id AS book_id, b.book_id AS goodreads_book_id, b.best_book_id, b.work_id, b.title, b.authors,
  b.original_publication_year, b.language_code, b.average_rating AS goodreads_average_rating,
  b.ratings_count AS goodreads_ratings_count,
  coalesce(r.rating_count, 0) AS rating_count, coalesce(r.avg_user_rating, 0.0) AS avg_user_rating,
  coalesce(t.to_read_count, 0) AS to_read_count, coalesce(g.tag_count, 0) AS tag_count
FROM ({CLEAN_BOOKS_SQL}) b
LEFT JOIN ({RATING_STATS_SQL}) r ON r.book_id = b.id
LEFT JOIN ({TO_READ_STATS_SQL}) t ON t.book_id = b.id
LEFT JOIN ({TAG_STATS_SQL}) g ON g.goodreads_book_id = b.book_id
"""

CORPUS_TOTALS_SQL = f"""
SELECT (SELECT count(*) FROM ({ENRICHED_BOOKS_SQL})) AS total_books,
  (SELECT count(*) FROM ({CLEAN_RATINGS_SQL})) AS total_ratings,
  (SELECT count(DISTINCT user_id) FROM ({CLEAN_RATINGS_SQL})) AS total_users,
  (SELECT count(*) FROM ({CLEAN_TO_READ_SQL})) AS total_to_read,
  (SELECT count(*) FROM ({TAG_USAGE_SQL})) AS total_tags_used
"""

TOP_RATED_BOOKS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rating_count DESC, avg_user_rating DESC, book_id) AS INTEGER) AS rank,
  book_id, title, authors, rating_count, avg_user_rating
FROM ({ENRICHED_BOOKS_SQL}) ORDER BY rank LIMIT 50
"""

TOP_TAGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY usage_count DESC, tag_name ASC NULLS LAST) AS INTEGER) AS rank,
  tag_name, usage_count
FROM ({TAG_USAGE_SQL}) ORDER BY rank LIMIT 50
"""

TOP_RATERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY ratings_given DESC, user_id) AS INTEGER) AS rank,
  user_id, ratings_given, avg_rating_given
FROM ({USER_PROFILES_SQL}) ORDER BY rank LIMIT 50
"""

ML_POPULARITY_DATASET_SQL = f"""
SELECT book_id, title, authors, goodreads_average_rating, goodreads_ratings_count, rating_count,
  avg_user_rating, to_read_count, tag_count, popularity_score,
  CASE WHEN popularity_score >= 600000 THEN 'élevée' WHEN popularity_score >= 100000 THEN 'moyenne'
       ELSE 'faible' END AS popularity_level
FROM (SELECT *, CAST(0.4 * rating_count + 0.3 * to_read_count + 0.1 * tag_count
                     + 0.2 * goodreads_ratings_count AS DOUBLE) AS popularity_score
      FROM ({ENRICHED_BOOKS_SQL}))
"""

FEATURE_CORRELATION_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{x}' AS feature_x, '{y}' AS feature_y,
  CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0
       THEN greatest(-1.0, least(1.0, covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)))) END AS correlation
FROM (SELECT CAST(coalesce({x}, 0) AS DOUBLE) AS x, CAST(coalesce({y}, 0) AS DOUBLE) AS y
      FROM ({ML_POPULARITY_DATASET_SQL}))"""
    for x in POPULARITY_FEATURES for y in POPULARITY_FEATURES
)

POPULARITY_LEVEL_DISTRIBUTION_SQL = f"""
SELECT popularity_level, count(*) AS "count" FROM ({ML_POPULARITY_DATASET_SQL}) GROUP BY popularity_level
"""

RATING_REACH_SQL = """
SELECT book_id, count(*) AS spark_ratings_count, count(DISTINCT user_id) AS spark_distinct_users_count,
  round(avg(rating), 4) AS spark_average_rating
FROM ratings WHERE book_id IS NOT NULL GROUP BY book_id
"""

TO_READ_REACH_SQL = """
SELECT book_id, count(*) AS spark_to_read_count, count(DISTINCT user_id) AS spark_to_read_users_count
FROM to_read WHERE book_id IS NOT NULL GROUP BY book_id
"""

BOOK_FEATURES_SQL = f"""
SELECT coalesce(b.id, 0) AS book_id, coalesce(CAST(b.book_id AS VARCHAR), '') AS goodreads_book_id,
  coalesce(b.best_book_id, 0) AS best_book_id, coalesce(b.work_id, 0) AS work_id,
  coalesce(b.title, '') AS title, coalesce(b.authors, '') AS authors,
  coalesce(b.original_publication_year, 0.0) AS original_publication_year,
  coalesce(b.average_rating, 0.0) AS catalog_average_rating,
  coalesce(b.ratings_count, 0) AS catalog_ratings_count,
  coalesce(b.work_ratings_count, 0) AS work_ratings_count,
  coalesce(b.work_text_reviews_count, 0) AS work_text_reviews_count,
  coalesce(r.spark_ratings_count, 0) AS spark_ratings_count,
  coalesce(r.spark_distinct_users_count, 0) AS spark_distinct_users_count,
  coalesce(r.spark_average_rating, 0.0) AS spark_average_rating,
  coalesce(t.spark_to_read_count, 0) AS spark_to_read_count,
  coalesce(t.spark_to_read_users_count, 0) AS spark_to_read_users_count,
  round(0.45 * ln(1 + coalesce(r.spark_ratings_count, 0)) + 0.35 * ln(1 + coalesce(t.spark_to_read_count, 0))
        + 0.20 * coalesce(r.spark_average_rating, 0.0), 4) AS spark_popularity_score
FROM books b
LEFT JOIN ({RATING_REACH_SQL}) r ON r.book_id = b.id
LEFT JOIN ({TO_READ_REACH_SQL}) t ON t.book_id = b.id
"""

TOP_BY_ENGAGEMENT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY spark_popularity_score DESC, book_id, title) AS INTEGER) AS rank,
  book_id, title, authors, spark_ratings_count, spark_to_read_count, spark_popularity_score
FROM ({BOOK_FEATURES_SQL}) ORDER BY rank LIMIT 10
"""

BOOK_TAG_WEIGHTS_SQL = f"""
SELECT e.book_id, t.tag_name, bt."count" AS tag_weight
FROM ({CLEAN_BOOK_TAGS_SQL}) bt
JOIN ({CLEAN_TAGS_SQL}) t USING (tag_id)
JOIN ({ENRICHED_BOOKS_SQL}) e ON e.goodreads_book_id = bt.goodreads_book_id
"""
