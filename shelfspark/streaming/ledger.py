"""Circulation ledger: interleaved checkouts, returns and stock updates applied per book.

Each book is a small state machine (copies owned and on the shelf, whether an
inventory row exists, its shelf, and the loans opened or closed since the
snapshot). Commands of one book are applied in ``seq`` order; a command at or
below the last applied ``seq`` is a retry or a replay and is skipped, which
also makes a restart from a checkpoint apply nothing twice.

The same fold runs on a stream (``applyInPandasWithState``) and on a table
(``applyInPandas``). Facts that come from the snapshot are attached to each
command by stream-static joins: whether the student and the book are known,
the book's stored stock, its number of open loans, and whether a returned
loan was open for that book. The state therefore holds only what the feed
changed, never the snapshot's loan list.

Commands of one book are necessarily applied one after another, so a book
that receives a large share of the feed is one sequential task per batch.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# The fold runs in Python workers; ship this module's code with the functions so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OPS = ("checkout", "return", "stock")

LEDGER_SCHEMA = (
    "seq long, op string, book_id long, loan_id long, student_id long, ts timestamp, days int, "
    "outcome string, available_after long, open_loans_after long, quantity_after long, "
    "shelf_after string, has_inventory boolean"
)
STATE_SCHEMA = (
    "last_seq long, quantity long, available long, has_inv boolean, shelf string, seed_open long, "
    "opened array<long>, closed array<long>"
)

GROUP = ["book_id", "lane"]
LANES = 1024
NUMBERS_AS_TEXT = [
    "book_id", "loan_id", "student_id", "quantity", "fact_seed_quantity", "fact_seed_available", "fact_seed_open",
]


def seed_facts(commands: DataFrame, students: DataFrame, catalog: DataFrame, inventory: DataFrame,
               loans: DataFrame) -> DataFrame:
    """Attach snapshot facts to every command (all joins keep the command side whole)."""
    known_students = students.select("student_id").distinct().withColumn("fact_known_student", F.lit(True))
    known_books = catalog.select("book_id").distinct().withColumn("fact_known_book", F.lit(True))
    stock = inventory.select(
        "book_id",
        F.lit(True).alias("fact_seed_has_inv"),
        F.coalesce("quantity", F.lit(0)).alias("fact_seed_quantity"),
        F.coalesce("available_quantity", F.lit(0)).alias("fact_seed_available"),
        F.col("shelf_location").alias("fact_seed_shelf"),
    )
    open_loans = loans.filter(F.col("return_date").isNull())
    open_counts = open_loans.groupBy("book_id").agg(F.count(F.lit(1)).alias("fact_seed_open"))
    open_pairs = open_loans.select("loan_id", "book_id").distinct().withColumn("fact_loan_open", F.lit(True))
    facts = (
        commands.join(known_students, "student_id", "left")
        .join(known_books, "book_id", "left")
        .join(stock, "book_id", "left")
        .join(open_counts, "book_id", "left")
        .join(open_pairs, ["loan_id", "book_id"], "left")
    )
    # Commands without a book touch no stock, so they need no common order and are spread over many groups.
    lane = F.when(F.col("book_id").isNull(), F.pmod(F.xxhash64("seq"), F.lit(LANES)))
    # Numbers that can be missing go to Python as text: pandas would turn them into floats, which round large ids.
    return facts.withColumns({"lane": lane} | {c: F.col(c).cast("string") for c in NUMBERS_AS_TEXT})


def _none(v):
    return None if pd.isna(v) else v


def _number(v) -> int | None:
    return None if pd.isna(v) else int(v)


def _fold(state: dict | None, rows: pd.DataFrame) -> tuple[dict, list[tuple]]:
    rows = rows.sort_values("seq", kind="mergesort")
    first = rows.iloc[0]
    if state is None:
        state = {
            "last_seq": None,
            "quantity": _number(first["fact_seed_quantity"]) or 0,
            "available": _number(first["fact_seed_available"]) or 0,
            "has_inv": bool(_none(first["fact_seed_has_inv"]) or False),
            "shelf": _none(first["fact_seed_shelf"]),
            "seed_open": _number(first["fact_seed_open"]) or 0,
            "opened": [],
            "closed": [],
        }
    opened, closed = set(state["opened"]), set(state["closed"])
    out = []
    for r in rows.itertuples(index=False):
        seq = int(r.seq)
        if state["last_seq"] is not None and seq <= state["last_seq"]:
            continue
        state["last_seq"] = seq
        op, book, loan, student = r.op, _number(r.book_id), _number(r.loan_id), _number(r.student_id)
        open_now = state["seed_open"] + len(opened) - len(closed)
        if op not in OPS:
            outcome = "unknown_op"
        elif op == "checkout":
            if student is None or book is None or loan is None:
                outcome = "missing_id"
            elif not _none(r.fact_known_student):
                outcome = "unknown_student"
            elif not _none(r.fact_known_book):
                outcome = "unknown_book"
            elif not state["has_inv"]:
                outcome = "no_inventory"
            elif state["available"] <= 0:
                outcome = "no_copy"
            else:
                outcome = "accepted"
                state["available"] -= 1
                opened.add(loan)
        elif op == "return":
            if loan is None or book is None:
                outcome = "missing_id"
            elif loan in opened:
                outcome = "accepted"
                opened.discard(loan)
            elif _none(r.fact_loan_open) and loan not in closed:
                outcome = "accepted"
                closed.add(loan)
            else:
                outcome = "unknown_loan"
            if outcome == "accepted" and state["has_inv"]:
                state["available"] = min(state["available"] + 1, state["quantity"])
        else:
            if book is None:
                outcome = "missing_id"
            elif not _none(r.fact_known_book):
                outcome = "unknown_book"
            else:
                outcome = "accepted"
                if not state["has_inv"]:
                    state.update(has_inv=True, quantity=0, available=0, shelf=None)
                qty = _number(r.quantity)
                if qty is not None:
                    state["quantity"] = qty
                    state["available"] = max(qty - open_now, 0)
                shelf = _none(r.shelf_location)
                if shelf is not None:
                    state["shelf"] = shelf
        open_now = state["seed_open"] + len(opened) - len(closed)
        # A book whose stored loans have all come back still has a state, with no open loans.
        has_state = book is not None and (state["has_inv"] or state["seed_open"] > 0)
        out.append((
            seq, op, book, loan, student, r.ts, _none(r.days), outcome,
            state["available"] if book is not None and state["has_inv"] else None,
            open_now if has_state else None,
            state["quantity"] if state["has_inv"] else None,
            state["shelf"],
            bool(state["has_inv"]),
        ))
    state["opened"], state["closed"] = sorted(opened), sorted(closed)
    return state, out


_COLUMNS = [c.split()[0] for c in LEDGER_SCHEMA.split(", ")]


def _frame(out: list[tuple]) -> pd.DataFrame:
    df = pd.DataFrame(out, columns=_COLUMNS, dtype=object)
    whole = ("seq", "book_id", "loan_id", "student_id", "available_after", "open_loans_after", "quantity_after")
    kinds = {c: "Int64" for c in whole} | {"days": "Int32", "has_inventory": bool}
    return df.astype(kinds).assign(ts=pd.to_datetime(df["ts"]))


def _apply_batch(rows: pd.DataFrame) -> pd.DataFrame:
    _, out = _fold(None, rows)
    return _frame(out)


def _apply_stream(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(batches), ignore_index=True)
    current = None
    if state.exists:
        (last_seq, quantity, available, has_inv, shelf, seed_open, opened, closed) = state.get
        current = {
            "last_seq": last_seq, "quantity": quantity, "available": available, "has_inv": has_inv,
            "shelf": shelf, "seed_open": seed_open, "opened": list(opened or []), "closed": list(closed or []),
        }
    new, out = _fold(current, rows)
    state.update((new["last_seq"], new["quantity"], new["available"], new["has_inv"], new["shelf"],
                  new["seed_open"], new["opened"], new["closed"]))
    yield _frame(out)


def ledger_batch(facts: DataFrame) -> DataFrame:
    """Apply a table of commands (with snapshot facts) book by book."""
    return facts.groupBy(*GROUP).applyInPandas(_apply_batch, LEDGER_SCHEMA)


def ledger_stream(facts: DataFrame) -> DataFrame:
    """Apply a stream of commands (with snapshot facts) book by book, keeping per-book state."""
    return facts.groupBy(*GROUP).applyInPandasWithState(
        _apply_stream, LEDGER_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )


RESULT_COLUMNS = ["seq", "op", "book_id", "loan_id", "outcome", "available_after", "open_loans_after"]
