"""Edit batches against a replay that applies one edit after another, on the given tables and on made-up histories."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from shelfspark.operators.groups import linked_groups
from shelfspark.operators.register import edit_students
from shelfspark.operators.stock_edits import edit_inventory
from shelfspark.plans import edits
from shelfspark.schemas import BOOK_CATALOG, INVENTORY, INVENTORY_EDITS, STUDENT_EDITS, STUDENTS
from shelfspark.sources.tables import Tables

DAY = dt.datetime(2026, 2, 1)


def once_in_order(rows):
    return sorted({row["seq"]: row for row in rows}.values(), key=lambda row: row["seq"])


def replay_students(rows, students):
    """Outcomes by seq, the register, and the ids deleted at some point."""
    register, outcomes, gone = {s["student_id"]: dict(s) for s in students}, {}, set()
    for e in once_in_order(rows):
        key, op, named = e["student_id"], e["op"], e["set_fields"] or []
        current = register.get(key)
        taken = {s["email"] for k, s in register.items() if k != key}
        if op not in ("insert", "patch", "delete"):
            outcome = "unknown_op"
        elif key is None:
            outcome = "missing_id"
        elif op == "insert":
            everyone = {s["email"] for s in register.values()}
            outcome = ("missing_field" if not e["full_name"] or not e["email"] else "id_taken" if current
                       else "email_taken" if e["email"] in everyone else "accepted")
            if outcome == "accepted":
                register[key] = {c: e[c] for c in ("student_id", "full_name", "email", "department", "level")} | {"created_at": e["ts"]}
        elif current is None:
            outcome = "unknown_student"
        elif op == "delete":
            outcome = "accepted"
            gone.add(key)
            del register[key]
        elif not named:
            outcome = "empty_patch"
        elif any(c in named and e[c] is None for c in ("full_name", "email")):
            outcome = "missing_field"
        elif "email" in named and e["email"] in taken:
            outcome = "email_taken"
        else:
            outcome = "accepted"
            current.update({c: e[c] for c in ("full_name", "email", "department", "level") if c in named})
        outcomes[e["seq"]] = outcome
    return outcomes, {tuple(s.values()) for s in register.values()}, gone


def replay_stock(rows, inventory, catalog):
    """Per seq the outcome and the stock after it, and the final stock by book."""
    stock = {r["book_id"]: [r["quantity"], r["available_quantity"], r["shelf_location"]] for r in inventory}
    found = {}
    for e in once_in_order(rows):
        book, op, named, quantity = e["book_id"], e["op"], e["set_fields"] or [], e["quantity"]
        outcome = ("unknown_op" if op not in ("insert", "patch", "delete") else "missing_id" if book is None
                   else "unknown_book" if op == "insert" and book not in catalog else "exists" if op == "insert" and book in stock
                   else "no_inventory" if op != "insert" and book not in stock else "empty_patch" if op == "patch" and not named
                   else "accepted")
        if outcome == "accepted" and op == "insert":
            quantity = 1 if quantity is None else quantity
            stock[book] = [quantity, quantity, e["shelf_location"]]
        elif outcome == "accepted" and op == "delete":
            del stock[book]
        elif outcome == "accepted":
            old = stock[book]
            available = old[1]
            if "available_quantity" in named:
                available = e["available_quantity"]
            elif "quantity" in named:
                available = max(0, (old[1] or 0) + (quantity or 0) - (old[0] or 0))
            stock[book] = [quantity if "quantity" in named else old[0], available, e["shelf_location"] if "shelf_location" in named else old[2]]
        shown = stock[book] if outcome == "accepted" and op != "delete" else [None] * 3
        found[e["seq"]] = (op, book, outcome, *shown)
    return found, stock


@pytest.mark.parametrize("data", ["sf_small", "odd_dir"])
def test_student_edits_equal_a_replay(spark, request, data, tmp_path):
    t = Tables(spark, request.getfixturevalue(data))
    outcomes, register, gone = replay_students(t.student_edits.collect(), [r.asDict() for r in t.students.collect()])
    result = edits.apply_student_edits(spark, t.data_dir, str(tmp_path))
    assert result.schema == STUDENTS and {tuple(r) for r in result.collect()} == register and result.count() == len(register)
    assert dict(spark.read.parquet(f"{tmp_path}/outcomes").select("seq", "outcome").collect()) == outcomes
    left = t.loans.where(~t.loans.student_id.isin(list(gone))).count()
    assert spark.read.parquet(f"{tmp_path}/loans").count() == left < t.loans.count()

    inserts = t.student_edits.where("op = 'insert'").collect()
    outcomes, register, _ = replay_students(inserts, [r.asDict() for r in t.students.collect()])
    result = edits.register_students(spark, t.data_dir, str(tmp_path / "new")).collect()
    assert {r["seq"]: tuple(r) for r in result} == {
        e["seq"]: (e["seq"], e["student_id"], e["email"], outcomes[e["seq"]]) for e in inserts}
    assert {tuple(r) for r in spark.read.parquet(f"{tmp_path}/new/students").collect()} == register


def made_up_student_edits(draw, n):
    """Invented edits of few students and e-mails, so that ids and e-mails are freed and taken again all the time."""
    rows = []
    for seq in draw.sample(range(10 * n), n):
        op = draw.choices(["insert", "patch", "delete", "merge", None], [8, 10, 6, 1, 1])[0]
        named = draw.choice([None, [], ["email"], ["email", "level"], ["full_name"], ["department", "level"], ["student_id"]])
        rows.append((seq, DAY + dt.timedelta(seconds=seq), op, draw.choice([None, *range(12)]), draw.choice(["Ana", "Bo", " ", "", None]),
                     draw.choice(["a@x", "A@x", "b@x", "c@x", "d@x", "", None]), "d", draw.choice(["L1", None]), named if op == "patch" else None))
    return rows + rows[: n // 10]


@pytest.mark.parametrize("seed", range(3))
def test_freed_emails_can_be_taken_again(spark, seed):
    rows = spark.createDataFrame(made_up_student_edits(random.Random(seed), 400), STUDENT_EDITS)
    students = spark.createDataFrame([(k, f"S{k}", e, None, "M1", DAY) for k, e in enumerate(["a@x", "z@x", "b@x", "y@x"])] +
                                     [(99, "Far", "far@x", None, None, DAY)], STUDENTS)
    outcomes, register, _ = replay_students(rows.collect(), [r.asDict() for r in students.collect()])
    done = edit_students(rows, students)
    assert dict(done.outcomes.select("seq", "outcome").collect()) == outcomes
    assert {tuple(r) for r in done.students.collect()} == register
    assert {"accepted", "id_taken", "email_taken", "unknown_student"} <= set(outcomes.values())


@pytest.mark.parametrize("data", ["sf_small", "odd_dir"])
def test_stock_edits_equal_a_replay(spark, request, data, tmp_path):
    t = Tables(spark, request.getfixturevalue(data))
    books = {r[0] for r in t.book_catalog.select("book_id").collect()}
    found, stock = replay_stock(t.inventory_edits.collect(), t.inventory.collect(), books)
    result = edits.edit_inventory(spark, t.data_dir, str(tmp_path)).collect()
    assert {r["seq"]: tuple(r[1:]) for r in result} == found and len(result) == len(found)
    left = spark.read.parquet(f"{tmp_path}/inventory")
    assert left.schema == INVENTORY and {r["book_id"]: list(r[1:4]) for r in left.collect()} == stock
    old = {r["book_id"]: tuple(r) for r in t.inventory.collect()}
    edited = {r["book_id"] for r in t.inventory_edits.select("book_id").collect()}
    assert all(tuple(r) == old[r["book_id"]] for r in left.collect() if r["book_id"] not in edited)


@pytest.mark.parametrize("seed", range(3))
def test_one_book_with_most_stock_edits(spark, seed):
    """Invented edits, nearly all of one book; its history is dealt to several tasks."""
    draw, rows = random.Random(seed), []
    fields = [None, [], ["quantity"], ["quantity"], ["quantity"], ["available_quantity"], ["quantity", "available_quantity"], ["shelf_location"]]
    for seq in draw.sample(range(10_000), 1500):
        op = draw.choices(["insert", "patch", "delete", "merge"], [2, 40, 1, 1])[0]
        quantity = draw.choice([None, -2, *range(9)])
        rows.append((seq, DAY, op, draw.choices([1, 2, 3, None, 4], [90, 3, 3, 1, 3])[0], quantity, draw.choice([None, -1, 3, 20]),
                     draw.choice(["A", "B", None]), draw.choice(fields) if op == "patch" else None))
    changes = spark.createDataFrame(rows + rows[:50], INVENTORY_EDITS)
    inventory = spark.createDataFrame([(1, 5, 2, "S", True, DAY), (3, None, None, None, None, None), (9, 1, 1, "T", False, DAY)], INVENTORY)
    catalog = spark.createDataFrame([(b, *[None] * 19) for b in (1, 2, 3, 9)], BOOK_CATALOG)
    found, stock = replay_stock(changes.collect(), inventory.collect(), {1, 2, 3, 9})
    done = edit_inventory(changes, inventory, catalog)
    assert {r["seq"]: tuple(r[1:]) for r in done.outcomes.collect()} == found
    assert {r["book_id"]: list(r[1:4]) for r in done.inventory.collect()} == stock


def test_groups_of_long_chains(spark):
    chain = [(i * 7919 % 10_007, (i + 1) * 7919 % 10_007) for i in range(300)]
    links = spark.createDataFrame([*chain, (-5, -5), (-7, -9), (None, 3)], "a long, b long")
    groups = {}
    for node, group in linked_groups(links).collect():
        groups.setdefault(group, set()).add(node)
    assert sorted(map(len, groups.values())) == [1, 2, 301]
