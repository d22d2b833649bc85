"""Tables that change batch by batch: a base and the changed rows of each batch, put together when read.

A batch writes only the rows that it changes. Every so many batches, the table is written whole as a new base, so that
reading never has to go through a long history. A batch that runs again overwrites its own changes and sees only those of
earlier batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shelfspark.sources import files

#: Later than every batch.
END = 1 << 62


def last_batch(spark, root: str, before: int = END) -> int | None:
    """The largest N below ``before`` for which ``root/batch=N`` was written to its end, if any."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
    found = [int(name.removeprefix("batch=")) for name in names if name.startswith("batch=")]
    whole = [n for n in found if n < before and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root}/batch={n}/_SUCCESS"))]
    return max(whole, default=None)


class LayeredTable:
    """The table ``seed``, with one row per ``key``, and what batches change in it, kept under ``root``."""

    def __init__(self, seed: DataFrame, key: str, root: str, compact_every: int = 20):
        self.seed, self.key, self.root, self.compact_every = seed, key, root, compact_every

    def before(self, batch: int = END) -> DataFrame:
        """The table as the batches before this one left it."""
        return self._merged(last_batch(self.seed.sparkSession, f"{self.root}/base", batch), batch)

    def _merged(self, base: int | None, batch: int) -> DataFrame:
        """The base written after batch ``base`` (the seed if none) with all later changes before ``batch``."""
        spark, schema = self.seed.sparkSession, self.seed.schema
        rows = self.seed if base is None else files.read_table(spark, f"{self.root}/base/batch={base}", schema)
        base = -1 if base is None else base
        last = last_batch(spark, f"{self.root}/changes", batch)
        if last is None or last <= base:
            return rows
        changes = files.read_table(spark, f"{self.root}/changes", StructType([*schema, StructField("batch", LongType())]))
        changes = changes.where((F.col("batch") > base) & (F.col("batch") < batch))
        latest = changes.groupBy(self.key).agg(F.max_by(F.struct(*schema.names), "batch").alias("_row")).select("_row.*")
        return rows.join(latest.select(self.key), self.key, "left_anti").select(schema.names).unionByName(latest)

    def change(self, batch: int, rows: DataFrame) -> DataFrame:
        """Write the new and changed rows of a batch, whole; returns them as written."""
        path = f"{self.root}/changes/batch={batch}"
        files.write_table(rows.select(self.seed.columns), path)
        base = last_batch(rows.sparkSession, f"{self.root}/base", batch)
        if batch - (-1 if base is None else base) >= self.compact_every:
            # If the batch runs again, its own base is replaced, so it must not be read for that.
            files.write_table(self._merged(base, batch + 1), f"{self.root}/base/batch={batch}")
        return files.read_table(rows.sparkSession, path, self.seed.schema)
