"""The batch job from raw feeds to every analytics output, and its first two stages.

``build_analytics`` runs in one session: it checks that every raw feed is
present before writing anything, profiles the feeds, cleans and writes them,
and then builds every later output from the *written* clean tables, so each
stage starts from materialized data instead of recomputing the cleaning.
Outputs go to fixed names under the output folder and replace earlier runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators.onerow import side_by_side
from shelfspark.plans import analytics
from shelfspark.plans.corpus import Corpus
from shelfspark.schemas import RAW_FEEDS, SCHEMAS
from shelfspark.session import new_output_dir
from shelfspark.sources import files
from shelfspark.sources.tables import Tables, require_tables

CLEAN_NAMES = {
    "books": "books_clean",
    "ratings": "ratings_clean",
    "tags": "tags_clean",
    "book_tags": "book_tags_clean",
    "to_read": "to_read_clean",
}


def profile_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of each raw feed; fails once, naming every absent feed."""
    require_tables(spark, data_dir, RAW_FEEDS)
    t = Tables(spark, data_dir)
    parts = []
    for name in RAW_FEEDS:
        df = getattr(t, name)
        cols = [f.name for f in SCHEMAS[name].fields]
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("source"),
                "row_count",
                F.lit(len(cols)).cast("int").alias("column_count"),
                F.array(*[F.lit(c) for c in cols]).alias("columns"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_raw_sources(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_output_dir(spark, "profile_raw_sources")
    profile = profile_of(spark, data_dir)
    files.write_table(profile, f"{out}/profile_rows")
    written = files.read_table(spark, f"{out}/profile_rows")
    files.write_report(written.withColumn("section", F.lit("sources")), f"{out}/profile", ["sources"])
    return written


def clean_and_write(spark: SparkSession, data_dir: str, out: str) -> tuple[Corpus, DataFrame]:
    """Clean the five feeds, write them, and return a corpus reading the written tables
    with the before-and-after row counts."""
    c = Corpus(spark, data_dir)
    cleaned = {"books": c.books, "ratings": c.ratings, "tags": c.tags, "book_tags": c.book_tags, "to_read": c.to_read}
    rows = []
    for raw_name, df in cleaned.items():
        path = f"{out}/{CLEAN_NAMES[raw_name]}"
        files.write_table(df, path)
        back = files.read_table(spark, path)
        setattr(c, raw_name, back)
        counts = side_by_side(
            [("raw_rows", getattr(c.raw, raw_name).agg(F.count(F.lit(1)))),
             ("clean_rows", back.agg(F.count(F.lit(1))))]
        )
        rows.append(counts.select(
            F.lit(raw_name).alias("source"), "raw_rows", "clean_rows",
            (F.col("raw_rows") - F.col("clean_rows")).alias("removed_rows"),
        ))
    report = rows[0]
    for r in rows[1:]:
        report = report.unionByName(r)
    return c, report


def clean_raw_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    require_tables(spark, data_dir, RAW_FEEDS)
    out = out_dir or new_output_dir(spark, "clean_raw_tables")
    _, report = clean_and_write(spark, data_dir, out)
    files.write_table(report, f"{out}/clean_report")
    return files.read_table(spark, f"{out}/clean_report")


def build_analytics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every batch stage and return the row count of each written output."""
    require_tables(spark, data_dir, RAW_FEEDS)
    out = out_dir or new_output_dir(spark, "build_analytics")
    counts: list[tuple[str, DataFrame]] = []

    def written(name: str, path: str, reader=None) -> DataFrame:
        df = reader(path) if reader else files.read_table(spark, path)
        counts.append((name, df.agg(F.count(F.lit(1)))))
        return df

    profile = profile_of(spark, data_dir)
    files.write_table(profile, f"{out}/profile_rows")
    files.write_report(
        files.read_table(spark, f"{out}/profile_rows").withColumn("section", F.lit("sources")),
        f"{out}/profile", ["sources"],
    )
    written("profile", f"{out}/profile_rows")

    c, _ = clean_and_write(spark, data_dir, out)
    for raw_name, clean_name in CLEAN_NAMES.items():
        written(clean_name, f"{out}/{clean_name}")

    files.write_table(c.enriched, f"{out}/books_enriched")
    c.enriched = written("books_enriched", f"{out}/books_enriched")
    files.write_table(c.tag_usage, f"{out}/tag_usage")
    c.tag_usage = written("tag_usage", f"{out}/tag_usage")
    files.write_table(c.user_profiles, f"{out}/user_profiles")
    c.user_profiles = written("user_profiles", f"{out}/user_profiles")

    analytics.publish_reports_of(spark, c, f"{out}/reports").collect()
    for name, schema_of in (
        ("top_books", analytics.top_rated_books_of(c)),
        ("top_tags", analytics.top_tags_of(c)),
        ("rating_distribution", analytics.stats.rating_distribution(c.ratings)),
        ("user_activity", analytics.top_raters_of(c)),
    ):
        written(name, f"{out}/reports/{name}", lambda p, s=schema_of.schema: files.read_csv_quoted(spark, p, s))

    files.write_table(c.ml_dataset, f"{out}/ml_popularity_dataset")
    c.ml_dataset = written("ml_popularity_dataset", f"{out}/ml_popularity_dataset")
    files.write_csv(c.ml_dataset, f"{out}/ml_popularity_dataset_csv")

    entries = analytics.dashboard_long_form(c)
    files.write_table(entries, f"{out}/dashboard_entries")
    entries = written("dashboard_summary", f"{out}/dashboard_entries")
    files.write_report(entries, f"{out}/dashboard_summary", analytics.DASHBOARD_SECTIONS)

    catalog = c.recommendation_catalog
    files.write_json_lines(catalog, f"{out}/recommendation_catalog")
    written("recommendation_catalog", f"{out}/recommendation_catalog",
            lambda p: files.read_json_lines(spark, p, catalog.schema))

    names = [n for n, _ in counts]
    row = side_by_side(counts)
    return row.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("output"), F.col(n).cast("long").alias("row_count")) for n in names]))
    )
