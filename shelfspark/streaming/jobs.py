"""Streaming jobs: the circulation ledger and the live librarian counters.

Both read the command feed as a stream, apply it with the per-book ledger and,
in ``foreachBatch``, write the batch's outcomes and the loans, stock and loan
analytics that it changed. The counters move by the difference between the new
and the old rows. A replayed batch overwrites its own folders, and the ledger
skips commands at or below the last applied ``seq``, so a restart from the
checkpoint counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators.circulation import KPI_COLUMNS, librarian_kpis, refresh_local_analytics
from shelfspark.schemas import COMMANDS
from shelfspark.sources import files
from shelfspark.streaming import ledger
from shelfspark.streaming.layers import LayeredTable, last_batch
from shelfspark.streaming.snapshots import changed_inventory, changed_loans


class Snapshot:
    """The operational tables the ledger starts from."""

    def __init__(self, students: DataFrame, catalog: DataFrame, analytics: DataFrame,
                 inventory: DataFrame, loans: DataFrame):
        self.students, self.catalog, self.analytics = students, catalog, analytics
        self.inventory, self.loans = inventory, loans

    def layered(self, out: str) -> tuple[LayeredTable, LayeredTable, LayeredTable]:
        """(inventory, loans, analytics) with the changes that the ledger keeps under ``out``."""
        return (
            LayeredTable(self.inventory, "book_id", f"{out}/state/inventory"),
            LayeredTable(self.loans, "loan_id", f"{out}/state/loans"),
            LayeredTable(self.analytics, "book_id", f"{out}/state/book_analytics"),
        )


def read_command_stream(spark: SparkSession, path: str, files_per_batch: int = 100) -> DataFrame:
    """The command feed as a stream of Parquet files (a folder or a glob), in batches of a bounded number of files."""
    return spark.readStream.schema(COMMANDS).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def run_ledger(spark: SparkSession, commands: DataFrame, seed: Snapshot, out: str,
               every: str | None = None, as_of=None, wait: bool = True):
    """Start the ledger stream; with ``every`` unset, process what is available and stop.

    With ``as_of`` set, the librarian counters are refreshed after every batch.
    Returns the streaming query.
    """
    facts = ledger.seed_facts(commands, seed.students, seed.catalog, seed.inventory, seed.loans)
    applied = ledger.ledger_stream(facts)
    inventory, loans, analytics = seed.layered(out)

    def each(batch: DataFrame, batch_id: int) -> None:
        outcomes_path = f"{out}/ledger/batch={batch_id}"
        files.write_table(batch, outcomes_path)
        outcomes = files.read_table(spark, outcomes_path)
        accepted = outcomes.filter(F.col("outcome") == "accepted")
        old_inventory, old_loans = inventory.before(batch_id), loans.before(batch_id)
        new_inventory = inventory.change(batch_id, changed_inventory(old_inventory, outcomes))
        new_loans = loans.change(batch_id, changed_loans(old_loans, outcomes))
        touched = accepted.select("book_id").distinct()

        def of_touched(df: DataFrame) -> DataFrame:
            return df.join(touched, "book_id", "left_semi").select(df.columns)

        analytics.change(batch_id, refresh_local_analytics(
            of_touched(seed.catalog), of_touched(analytics.before(batch_id)), of_touched(loans.before(batch_id + 1))
        ))
        if as_of is not None:
            replaced = [old.join(new.select(key), key, "left_semi") for old, new, key in (
                (old_inventory, new_inventory, "book_id"), (old_loans, new_loans, "loan_id"))]
            _move_counters(seed, out, batch_id, [new_inventory, new_loans], replaced, as_of)

    writer = applied.writeStream.foreachBatch(each).option("checkpointLocation", f"{out}/checkpoint")
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    query = writer.start()
    if wait and not every:
        query.awaitTermination()
    return query


def ledger_outcomes(spark: SparkSession, out: str) -> DataFrame:
    return files.read_table(spark, f"{out}/ledger").select(*ledger.RESULT_COLUMNS)


def final_state(out: str, seed: Snapshot) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(inventory, loans, analytics) after the last processed batch."""
    inventory, loans, analytics = seed.layered(out)
    return inventory.before(), loans.before(), analytics.before()


def counters(seed: Snapshot, out: str, as_of, before: int = 1 << 62) -> DataFrame:
    """The librarian counters after the last batch below ``before``; counted from the tables if there was none."""
    spark = seed.catalog.sparkSession
    last = last_batch(spark, f"{out}/kpis", before)
    if last is None:
        return librarian_kpis(seed.catalog, seed.inventory, seed.students, seed.loans, as_of)
    return files.read_table(spark, f"{out}/kpis/batch={last}")


def _move_counters(seed: Snapshot, out: str, batch_id: int, new: list[DataFrame], old: list[DataFrame], as_of) -> None:
    """Add what the new (inventory, loans) rows count for, and take off what the rows they replace did."""
    no_books, no_students = seed.catalog.limit(0), seed.students.limit(0)
    parts = [(1, counters(seed, out, as_of, batch_id))]
    parts += [(sign, librarian_kpis(no_books, rows[0], no_students, rows[1], as_of)) for sign, rows in ((1, new), (-1, old))]
    signed = [part.select(*[(sign * F.col(c)).alias(c) for c in KPI_COLUMNS]) for sign, part in parts]
    moved = signed[0].unionByName(signed[1]).unionByName(signed[2]).agg(*[F.sum(c).alias(c) for c in KPI_COLUMNS])
    # Copies out are not a sum over rows, as they never fall below zero.
    out_now = F.greatest(F.col("total_book_copies") - F.col("available_books"), F.lit(0))
    files.write_table(moved.withColumn("borrowed_books", out_now), f"{out}/kpis/batch={batch_id}")
