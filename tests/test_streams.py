"""The circulation ledger against a plain sequential replay, as a stream, as a batch and
across a restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shelfspark.plans import streams
from shelfspark.schemas import COMMANDS, INVENTORY, LOANS
from shelfspark.operators.circulation import librarian_kpis, refresh_local_analytics
from shelfspark.sources.tables import Tables
from shelfspark.streaming import jobs, ledger
from shelfspark.streaming.layers import LayeredTable


def replay(data_dir: str) -> dict[int, tuple]:
    """Apply every distinct command in seq order, one at a time, from the raw tables."""
    def read(n):
        return pq.read_table(os.path.join(data_dir, f"{n}.parquet")).to_pandas()

    cmds = read("commands").drop_duplicates("seq").sort_values("seq")
    students = set(read("students").student_id.dropna())
    books = set(read("book_catalog").book_id.dropna())
    inv = {int(r.book_id): r for r in read("inventory").itertuples()}
    loans = read("loans")
    open_loans = {}
    for r in loans[loans.return_date.isna()].itertuples():
        open_loans.setdefault(int(r.book_id), set()).add(int(r.loan_id))
    stock = {b: [0 if pd.isna(r.quantity) else int(r.quantity),
                 0 if pd.isna(r.available_quantity) else int(r.available_quantity)] for b, r in inv.items()}
    out = {}
    for c in cmds.itertuples():
        book = None if pd.isna(c.book_id) else int(c.book_id)
        loan = None if pd.isna(c.loan_id) else int(c.loan_id)
        known = book in stock or book in open_loans
        if c.op == "checkout":
            if pd.isna(c.student_id) or book is None or loan is None:
                o = "missing_id"
            elif int(c.student_id) not in students:
                o = "unknown_student"
            elif book not in books:
                o = "unknown_book"
            elif book not in stock:
                o = "no_inventory"
            elif stock[book][1] <= 0:
                o = "no_copy"
            else:
                o = "accepted"
                stock[book][1] -= 1
                open_loans.setdefault(book, set()).add(loan)
        elif c.op == "return":
            if loan is None or book is None:
                o = "missing_id"
            elif loan in open_loans.get(book, set()):
                o = "accepted"
                open_loans[book].discard(loan)
                if book in stock:
                    stock[book][1] = min(stock[book][1] + 1, stock[book][0])
            else:
                o = "unknown_loan"
        elif c.op == "stock":
            if book is None:
                o = "missing_id"
            elif book not in books:
                o = "unknown_book"
            else:
                o = "accepted"
                stock.setdefault(book, [0, 0])
                if not pd.isna(c.quantity):
                    stock[book] = [int(c.quantity), max(int(c.quantity) - len(open_loans.get(book, ())), 0)]
        else:
            o = "unknown_op"
        avail = stock[book][1] if book in stock else None
        has_state = book in stock or known
        out[int(c.seq)] = (o, avail, len(open_loans.get(book, ())) if has_state else None)
    return out


def test_stream_matches_sequential_replay(spark, sf_small):
    got = {r.seq: (r.outcome, r.available_after, r.open_loans_after) for r in streams.circulation_ledger(spark, sf_small).collect()}
    assert got == replay(sf_small)


def test_batch_matches_stream(spark, sf_small):
    a = sorted(streams.circulation_ledger(spark, sf_small).collect())
    b = sorted(streams.circulation_ledger_batch(spark, sf_small).collect())
    assert a == b


TS = dt.datetime(2026, 2, 2, 9, tzinfo=dt.timezone.utc)


def test_one_copy_checkout_checkout_return_checkout(spark):
    students = spark.createDataFrame([(1,), (2,), (3,)], "student_id long")
    catalog = spark.createDataFrame([(10,)], "book_id long")
    inventory = spark.createDataFrame([(10, 1, 1, "A", True, None)], INVENTORY)
    loans = spark.createDataFrame([], LOANS)
    cmds = spark.createDataFrame(
        [(1, TS, "checkout", 10, 1, 101, None, None, None), (2, TS, "checkout", 10, 2, 102, None, None, None),
         (3, TS, "return", 10, None, 101, None, None, None), (4, TS, "checkout", 10, 3, 103, None, None, None)],
        COMMANDS,
    )
    facts = ledger.seed_facts(cmds, students, catalog, inventory, loans)
    got = [r.outcome for r in ledger.ledger_batch(facts).orderBy("seq").collect()]
    assert got == ["accepted", "no_copy", "accepted", "accepted"]


def test_large_ids_and_commands_without_a_book(spark):
    large = 2**53 + 1
    students = spark.createDataFrame([(1,)], "student_id long")
    catalog = spark.createDataFrame([(10,)], "book_id long")
    inventory = spark.createDataFrame([(10, 2, 2, "A", True, None)], INVENTORY)
    cmds = spark.createDataFrame(
        [(1, TS, "checkout", 10, 1, large, None, None, None), (2, TS, "stock", 10, None, None, None, 5, None),
         (3, TS, "return", 10, None, large - 1, None, None, None), (4, TS, "return", None, None, large, None, None, None),
         (5, TS, "lend", None, None, None, None, None, None)],
        COMMANDS,
    )
    facts = ledger.seed_facts(cmds, students, catalog, inventory, spark.createDataFrame([], LOANS))
    got = [(r.loan_id, r.outcome, r.open_loans_after) for r in ledger.ledger_batch(facts).orderBy("seq").collect()]
    assert got == [
        (large, "accepted", 1), (None, "accepted", 1), (large - 1, "unknown_loan", 1), (large, "missing_id", None),
        (None, "unknown_op", None),
    ]


def test_restart_applies_nothing_twice(spark, sf_small):
    feed = pq.read_table(os.path.join(sf_small, "commands.parquet")).to_pandas().sort_values("seq")
    folder = tempfile.mkdtemp(prefix="run-")
    half = len(feed) // 2
    import pyarrow as pa

    schema = pa.schema([
        ("seq", pa.int64()), ("ts", pa.timestamp("us", tz="UTC")), ("op", pa.string()),
        ("book_id", pa.int64()), ("student_id", pa.int64()), ("loan_id", pa.int64()),
        ("days", pa.int32()), ("quantity", pa.int64()), ("shelf_location", pa.string()),
    ])
    pq.write_table(pa.Table.from_pandas(feed.iloc[:half], schema=schema, preserve_index=False), f"{folder}/a.parquet")
    t = Tables(spark, sf_small)
    seed = jobs.Snapshot(t.students, t.book_catalog, t.book_analytics, t.inventory, t.loans)
    out = tempfile.mkdtemp(prefix="run-")
    jobs.run_ledger(spark, jobs.read_command_stream(spark, folder), seed, out)
    # The second file repeats the tail of the first one, as a retried delivery would.
    pq.write_table(pa.Table.from_pandas(feed.iloc[half - 50:], schema=schema, preserve_index=False), f"{folder}/b.parquet")
    jobs.run_ledger(spark, jobs.read_command_stream(spark, folder), seed, out)
    got = jobs.ledger_outcomes(spark, out)
    assert got.count() == got.select("seq").distinct().count()
    assert sorted(got.collect()) == sorted(streams.circulation_ledger_batch(spark, sf_small).collect())
    kpis_inputs = jobs.final_state(out, seed)[1]
    assert kpis_inputs.count() == kpis_inputs.select("loan_id").distinct().count()


def test_counters_equal_a_recount_after_every_batch(spark, sf_small):
    """The feed comes in several files, one per batch; each batch writes only the rows that it changes."""
    folder, out, t = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-"), Tables(spark, sf_small)
    seed = jobs.Snapshot(t.students, t.book_catalog, t.book_analytics, t.inventory, t.loans)
    middle = t.commands.agg(F.percentile("seq", [0.3, 0.6]).alias("at")).first()["at"]
    for batch, (low, high) in enumerate([(-1, middle[0]), (middle[0], middle[1]), (middle[1], 1 << 60)]):
        t.commands.where((F.col("seq") > low) & (F.col("seq") <= high)).coalesce(1).write.mode("append").parquet(folder)
        jobs.run_ledger(spark, jobs.read_command_stream(spark, folder), seed, out, as_of=streams.KPI_AS_OF)
        inventory, loans, analytics = jobs.final_state(out, seed)
        recount = librarian_kpis(t.book_catalog, inventory, t.students, loans, streams.KPI_AS_OF)
        assert jobs.counters(seed, out, streams.KPI_AS_OF).collect() == recount.collect()
        written = spark.read.parquet(f"{out}/state/loans/changes/batch={batch}")
        assert 0 < written.count() <= spark.read.parquet(f"{out}/ledger/batch={batch}").where("outcome = 'accepted'").count()
    done = spark.read.parquet(f"{out}/ledger").where("outcome = 'accepted'")
    assert loans.count() == t.loans.count() + done.where("op = 'checkout'").count()
    fresh = refresh_local_analytics(t.book_catalog, t.book_analytics, loans, books=done)
    assert sorted(analytics.collect(), key=str) == sorted(fresh.collect(), key=str)
    assert streams.live_librarian_kpis(spark, sf_small).collect() == recount.collect()


def test_layers_are_merged_and_compacted(spark, tmp_path):
    schema = "id long, v string"
    table = LayeredTable(spark.createDataFrame([(1, "a"), (2, "b")], schema), "id", str(tmp_path), compact_every=3)
    states = [{1: "a", 2: "b"}]
    for batch, rows in enumerate([[(1, "c")], [(3, "d")], [(1, None)], [], [(2, "e"), (1, "f")]]):
        # A batch that stops half way and runs again leaves no trace of the first attempt.
        table.change(batch, spark.createDataFrame([(9, "lost")], schema))
        table.change(batch, spark.createDataFrame(rows, schema))
        states.append(states[-1] | dict(rows))
    for batch, state in enumerate(states):
        assert dict(table.before(batch).collect()) == state
    assert sorted(p.name for p in (tmp_path / "base").iterdir()) == ["batch=2"]
