"""Circulation feed jobs: the ledger, the live counters and the end-to-end demand forecast.

Each public function takes ``(spark, data_dir)`` and reads the command feed of
the folder as a stream, processing everything available before returning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.operators import ml
from shelfspark.plans import catalog as catalog_plans
from shelfspark.plans.ml import load_forest, rebuild_from
from shelfspark.session import new_output_dir
from shelfspark.sources import files
from shelfspark.sources.tables import Tables
from shelfspark.streaming import jobs, ledger

KPI_AS_OF = "2026-03-01"


def _snapshot(t: Tables) -> jobs.Snapshot:
    return jobs.Snapshot(t.students, t.book_catalog, t.book_analytics, t.inventory, t.loans)


def command_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.read_command_stream(spark, f"{data_dir.rstrip('/')}/commands[.]parquet")


def circulation_ledger(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the command stream per book; return one outcome row per distinct command."""
    out = out_dir or new_output_dir(spark, "circulation_ledger")
    jobs.run_ledger(spark, command_feed(spark, data_dir), _snapshot(Tables(spark, data_dir)), out)
    return jobs.ledger_outcomes(spark, out)


def circulation_ledger_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same ledger over the command table at once, without a stream."""
    t = Tables(spark, data_dir)
    facts = ledger.seed_facts(t.commands, t.students, t.book_catalog, t.inventory, t.loans)
    return ledger.ledger_batch(facts).select(*ledger.RESULT_COLUMNS)


def live_librarian_kpis(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        as_of: str = KPI_AS_OF, every: str | None = None) -> DataFrame:
    """Librarian counters kept current while the command stream is applied.

    With ``every`` (for example '30 seconds') the stream keeps running and the
    counters are rewritten after each trigger; without it, the available
    commands are processed and the final counters returned.
    """
    out = out_dir or new_output_dir(spark, "live_librarian_kpis")
    t = Tables(spark, data_dir)
    seed = _snapshot(t)
    query = jobs.run_ledger(spark, command_feed(spark, data_dir), seed, out, every=every, as_of=as_of)
    if every:
        return query
    return jobs.counters(seed, out, as_of)


def circulation_to_demand_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sync the catalog, apply the feed, retrain the demand model and predict every book."""
    out = out_dir or new_output_dir(spark, "circulation_to_demand_forecast")
    t = Tables(spark, data_dir)
    synced = catalog_plans.sync_snapshots(t, f"{out}/sync")
    seed = jobs.Snapshot(t.students, synced["book_catalog"], synced["book_analytics"], synced["inventory"], t.loans)
    jobs.run_ledger(spark, command_feed(spark, data_dir), seed, f"{out}/ledger")
    inventory, loans, analytics = jobs.final_state(f"{out}/ledger", seed)
    dataset, run, _ = rebuild_from(spark, seed.catalog, analytics, inventory, loans, f"{out}/model")
    model = load_forest(spark, f"{out}/model/regressor/model")
    pred = ml.predict_demand(model, dataset)
    return dataset.select("book_id", "demand_score").join(pred, "book_id").select(
        "book_id", F.col("demand_score").cast("double"), "predicted_demand_score"
    )
