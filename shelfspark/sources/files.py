"""File sources and sinks: CSV, Parquet, JSON lines and one-document JSON reports.

Writers replace earlier output at the same location (``mode('overwrite')``),
so rerunning a job after a failure leaves exactly one complete copy. Readers
take declared schemas; inference is opt-in.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# CSV dialect used for every file this library writes: header line, fields in
# double quotes when needed, a quote inside a field written as two quotes,
# spaces around text kept.
CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """CSV with a header; types inferred only when no schema is given."""
    reader = spark.read.options(**CSV_OPTIONS)
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(schema).csv(path)


def read_csv_quoted(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """CSV whose quoted fields may hold commas, doubled quotes and line breaks.

    Multi-line records make the file unsplittable, so use this only for the
    feeds that need it (book titles), not for the large rating logs.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(schema).csv(path)


def read_csv_records(spark: SparkSession, path: str, schema: StructType, skipped: str = "skipped_record") -> DataFrame:
    """CSV records typed by ``schema``, with the text of every record that has too many fields in the column ``skipped``.

    That column is null for good records. Missing trailing fields become null, and so do values that do not fit their type.
    An empty field is null, ``""`` is empty text, and all other text comes back exactly, with its spaces and line breaks.
    Columns are found by the header, in any order; those that ``schema`` does not name are left out.

    Only feeds with text can have line breaks inside fields. The others are split over tasks within a file.
    """
    options = CSV_OPTIONS | {"lineSep": "\n", "multiLine": str(any(f.dataType == StringType() for f in schema)).lower()}
    header = spark.read.options(**options).csv(path).columns
    absent = [name for name in schema.names if name not in header]
    if absent:
        raise ValueError(f"{path} lacks the columns {', '.join(absent)}")
    types = {f.name: f.dataType for f in schema}
    fields = [StructField(name, types.get(name, StringType())) for name in header]
    # Text that equals the null value would be read as null, so it is one that no file has.
    reading = {"mode": "PERMISSIVE", "nullValue": f"null {uuid.uuid4()}", "columnPruning": "false", "columnNameOfCorruptRecord": skipped}
    records = spark.read.options(**options, **reading).schema(StructType([*fields, StructField(skipped, StringType())])).csv(path)
    commas = F.regexp_replace(skipped, '"[^"]*"|[^,"]', "")
    return records.withColumn(skipped, F.when(F.length(commas) >= len(header), F.col(skipped))).select(*schema.names, skipped)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Parquet, replacing earlier output at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_csv(
    df: DataFrame, path: str, single_file: bool = False, quote_all: bool = False
) -> None:
    """CSV with a header. ``single_file`` folds the output into one part file and is meant
    for bounded reports only."""
    if single_file:
        df = df.coalesce(1)
    (
        df.write.mode("overwrite")
        .options(**CSV_OPTIONS)
        .option("quoteAll", "true" if quote_all else "false")
        .csv(path)
    )


def write_json_lines(df: DataFrame, path: str) -> None:
    """JSON lines, one record per row; empty arrays are written as ``[]``."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def write_report(long_form: DataFrame, path: str, sections: list[str], section_col: str = "section") -> None:
    """One JSON document with one field per section, each the list of that section's rows.

    ``long_form`` holds every entry of a bounded report (totals, top-k lists,
    small distributions) tagged by ``section_col``. A single global aggregate
    folds the entries into one row, so nothing passes through the driver.
    """
    entry = F.struct(*[c for c in long_form.columns if c != section_col])
    doc = long_form.agg(
        *[
            F.collect_list(F.when(F.col(section_col) == F.lit(name), entry)).alias(name)
            for name in sections
        ]
    )
    doc.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_report(spark: SparkSession, path: str, section: str) -> DataFrame:
    """Rows of one section of a report written by ``write_report``."""
    doc = spark.read.json(path)
    return doc.select(F.inline(F.col(section)))
