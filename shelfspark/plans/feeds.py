"""Taking in data that others deliver: raw feeds as CSV files and recommendation catalogs with numbers as text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shelfspark.operators import delivered_catalog
from shelfspark.schemas import RAW_FEEDS, SCHEMAS
from shelfspark.session import new_output_dir
from shelfspark.sources import files
from shelfspark.sources.tables import require_tables


def csv_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.csv"


def import_csv_feeds(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the five raw feeds from ``<csv_dir>/<name>.csv`` and report what each of them holds.

    Each file is read once. Its typed rows go to ``<out_dir>/<name>/record=loaded``, and records with too many fields, as
    they stand in the file, to ``<out_dir>/<name>/record=skipped``. Missing files are named all at once, before any work.
    """
    require_tables(spark, csv_dir, RAW_FEEDS, csv_path)
    out, reports = out_dir or new_output_dir(spark, "import_csv_feeds"), []
    for name in RAW_FEEDS:
        schema, skipped = SCHEMAS[name], F.col("skipped_record")
        records = files.read_csv_records(spark, csv_path(csv_dir, name), schema)
        records = records.withColumn("record", F.when(skipped.isNull(), "loaded").otherwise("skipped"))
        files.write_table(records, f"{out}/{name}", partition_by=["record"])
        written = files.read_table(spark, f"{out}/{name}", records.schema)
        loaded = F.col("record") == "loaded"
        nulls = reduce(lambda a, b: a + b, [F.col(c).isNull().cast("long") for c in schema.names])
        texts = [F.coalesce(F.length(f.name), F.lit(0)) for f in schema if f.dataType == StringType()]
        characters = reduce(lambda a, b: a + b, texts, F.lit(0)).cast("long")
        reports.append(written.agg(
            F.lit(name).alias("source"),
            F.count_if(loaded).alias("loaded_rows"),
            F.count_if(~loaded).alias("skipped_rows"),
            F.coalesce(F.sum(F.when(loaded, nulls)), F.lit(0)).alias("null_values"),
            F.coalesce(F.sum(F.when(loaded, characters)), F.lit(0)).alias("text_characters"),
        ))
    return reduce(DataFrame.unionByName, reports)


def load_recommendation_catalog(delivered: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Clean a delivered catalog and write it, with a report of how many records came, stayed and were dropped."""
    spark = delivered.sparkSession
    out = out_dir or new_output_dir(spark, "load_recommendation_catalog")
    files.write_table(delivered_catalog.clean(delivered), f"{out}/records")
    checked = files.read_table(spark, f"{out}/records")
    kept = F.col("book_id").isNotNull()
    counts = {"delivered": F.lit(True), "kept": kept, "dropped": ~kept}
    report = checked.agg(*[F.count_if(which).alias(name) for name, which in counts.items()]).select(
        F.lit("records").alias("section"), *counts
    )
    files.write_report(report, f"{out}/report", ["records"])
    return checked.where(kept)
