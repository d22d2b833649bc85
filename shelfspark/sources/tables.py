"""Reading the named tables of a data folder.

A data folder holds one Parquet table per name (``<folder>/<name>.parquet``).
Tables are always read with their declared schema; Catalyst then prunes the
columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from shelfspark.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema; fails naming columns that it lacks."""
    path = table_path(data_dir, name)
    present = spark.read.parquet(path).columns
    absent = [c for c in SCHEMAS[name].names if c not in present]
    if absent:
        raise ValueError(f"table {name} in {data_dir} lacks the columns {', '.join(absent)}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def missing_tables(spark: SparkSession, data_dir: str, names, path_of=table_path) -> list[str]:
    """Names among ``names`` whose table cannot be found in ``data_dir``, where ``path_of`` says it lies."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    missing = []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(path_of(data_dir, name))
        if not path.getFileSystem(conf).exists(path):
            missing.append(name)
    return missing


def require_tables(spark: SparkSession, data_dir: str, names, path_of=table_path) -> None:
    """Fail once, naming every absent table, before any work starts."""
    missing = missing_tables(spark, data_dir, names, path_of)
    if missing:
        raise FileNotFoundError(
            f"missing sources in {data_dir}: {', '.join(missing)}"
        )


class Tables:
    """Lazy accessor for the tables of one data folder: ``Tables(spark, d).ratings``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            try:
                self._cache[name] = load_table(self.spark, self.data_dir, name)
            except AnalysisException as exc:
                raise FileNotFoundError(f"missing source {name} in {self.data_dir}") from exc
        return self._cache[name]
