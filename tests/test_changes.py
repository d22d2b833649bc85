"""Change batches against their plain-SQL statements and hand-made edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from shelfspark.operators import changes
from shelfspark.plans import changes as P
from shelfspark.schemas import COMMANDS, INVENTORY, LOANS
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = [
    (P.validate_commands, P.VALIDATE_COMMANDS_SQL),
    (P.apply_checkouts, P.APPLY_CHECKOUTS_SQL),
    (P.apply_returns, P.APPLY_RETURNS_SQL),
    (P.apply_stock_updates, P.APPLY_STOCK_UPDATES_SQL),
]


@pytest.mark.parametrize("data", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, data, query, sql):
    data_dir = request.getfixturevalue(data)
    assert_same_rows(query(spark, data_dir), duck_for(data_dir), sql)


TS = dt.datetime(2026, 2, 2, 10, 0, tzinfo=dt.timezone.utc)


def _cmd(seq, op, book=None, student=None, loan=None, quantity=None, shelf=None):
    return (seq, TS, op, book, student, loan, None, quantity, shelf)


def test_one_copy_unknown_student_then_two_known(spark):
    students = spark.createDataFrame([(1, "A"), (2, "B")], "student_id long, full_name string")
    catalog = spark.createDataFrame([(10,)], "book_id long")
    inventory = spark.createDataFrame([(10, 1, 1, "A-1", True, None)], INVENTORY)
    loans = spark.createDataFrame([], LOANS)
    cmds = spark.createDataFrame(
        [_cmd(1, "checkout", 10, 99, 500), _cmd(2, "checkout", 10, 1, 501),
         _cmd(3, "checkout", 10, 2, 502), _cmd(3, "checkout", 10, 2, 502)],
        COMMANDS,
    )
    res = changes.apply_checkouts(cmds, students, catalog, inventory, loans)
    got = {r.seq: r.outcome for r in res.outcomes.collect()}
    assert got == {1: "unknown_student", 2: "accepted", 3: "no_copy"}
    assert [r.available_quantity for r in res.inventory.collect()] == [0]
    assert res.loans.count() == 1


def test_same_loan_returned_twice_restores_one_copy(spark):
    loans = spark.createDataFrame(
        [(7, 1, 10, dt.date(2026, 1, 1), dt.date(2026, 1, 15), None, "BORROWED", None)], LOANS
    )
    inventory = spark.createDataFrame([(10, 2, 0, None, True, None)], INVENTORY)
    cmds = spark.createDataFrame([_cmd(1, "return", loan=7), _cmd(2, "return", loan=7)], COMMANDS)
    res = changes.apply_returns(cmds, loans, inventory)
    assert {r.seq: r.outcome for r in res.outcomes.collect()} == {1: "accepted", 2: "already_returned"}
    assert res.inventory.collect()[0].available_quantity == 1
    assert res.loans.collect()[0].status == "RETURNED"


def test_quantity_below_open_loans_leaves_nothing_available(spark):
    catalog = spark.createDataFrame([(10,)], "book_id long")
    inventory = spark.createDataFrame([(10, 5, 2, "A-1", True, None)], INVENTORY)
    loans = spark.createDataFrame(
        [(i, 1, 10, dt.date(2026, 1, 1), dt.date(2026, 1, 15), None, "BORROWED", None) for i in range(3)],
        LOANS,
    )
    cmds = spark.createDataFrame([_cmd(1, "stock", 10, quantity=1)], COMMANDS)
    res = changes.apply_stock_updates(cmds, catalog, inventory, loans)
    row = res.outcomes.collect()[0]
    assert (row.outcome, row.quantity, row.available_quantity, row.shelf_location) == ("accepted", 1, 0, "A-1")


def test_position_within_key_splits_a_hot_key(spark):
    from pyspark.sql import functions as F

    from shelfspark.operators.rankings import position_within_key

    df = spark.range(5000).select(
        F.when(F.col("id") % 10 < 7, F.lit(1)).otherwise(F.col("id") % 13).alias("k"), F.col("id").alias("o")
    )
    got = position_within_key(df, "k", "o", "p").collect()
    want = {}
    for r in sorted(df.collect(), key=lambda r: (r.k, r.o)):
        want[(r.k, r.o)] = want.get(("n", r.k), 0) + 1
        want[("n", r.k)] = want[(r.k, r.o)]
    assert all(r.p == want[(r.k, r.o)] for r in got)
    assert len(got) == 5000
