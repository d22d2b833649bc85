"""Row edits against a plain one-at-a-time replay on small hand-made tables.

The student names and e-mail addresses below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shelfspark.operators import edits

STUDENTS = "student_id long, full_name string, email string, department string, level string, created_at timestamp"
T0 = dt.datetime(2026, 1, 1)


def replay_inserts(table: list[tuple], rows: list[tuple]) -> tuple[dict[int, str], set[int]]:
    """Apply (seq, id, name, email) one at a time; return outcomes and the ids in the table."""
    ids = {r[0] for r in table}
    emails = {r[2] for r in table if r[2] is not None}
    out = {}
    seen = set()
    for seq, sid, name, email in sorted(rows):
        if seq in seen:
            continue
        seen.add(seq)
        if sid is None:
            out[seq] = "missing_student_id"
        elif name is None or not name.strip():
            out[seq] = "missing_full_name"
        elif email is None or not email.strip():
            out[seq] = "missing_email"
        elif sid in ids:
            out[seq] = "duplicate_student_id"
        elif email in emails:
            out[seq] = "duplicate_email"
        else:
            out[seq] = "accepted"
            ids.add(sid)
            emails.add(email)
    return out, ids


def test_inserts_match_one_at_a_time(spark):
    table = [(1, "Ann Example", "ann@example.test", "math", "L1", T0),
             (2, "Bo Example", "bo@example.test", "cs", "L2", T0)]
    rows = [
        (10, 3, "Cy Example", "cy@example.test"),
        (11, 3, "Cy Again", "other@example.test"),     # same id as an accepted row
        (12, 4, "Di Example", "other@example.test"),   # e-mail of a refused row: still free
        (13, 5, "Ed Example", "ann@example.test"),     # e-mail already in the table
        (14, 6, "  ", "blank@example.test"),           # blank name
        (15, None, "No Id", "noid@example.test"),
        (16, 7, "Fay Example", None),
        (17, 8, "Gus Example", "gus@example.test"),
        (17, 8, "Gus Example", "gus@example.test"),    # retried copy of one edit
        (18, 9, "Hal Example", "gus@example.test"),    # e-mail taken earlier in the batch
        (19, 1, "Ivy Example", "ivy@example.test"),    # id already in the table
    ]
    want, ids = replay_inserts(table, rows)
    t = spark.createDataFrame(table, STUDENTS)
    r = spark.createDataFrame(rows, "seq long, student_id long, full_name string, email string")
    res = edits.insert_rows(t, r, edits.STUDENT_RULES)
    got = {x.seq: x.outcome for x in res.outcomes.collect()}
    assert got == want
    assert {x.student_id for x in res.table.collect()} == ids
    assert res.table.count() == len(ids)
    assert res.table.schema == t.schema


def test_insert_chain_needs_several_rounds(spark):
    t = spark.createDataFrame([], STUDENTS)
    rows = [(1, 1, "A", "x@example.test"), (2, 1, "B", "y@example.test"), (3, 2, "C", "y@example.test"),
            (4, 2, "D", "z@example.test"), (5, 3, "E", "z@example.test")]
    want, _ = replay_inserts([], rows)
    r = spark.createDataFrame(rows, "seq long, student_id long, full_name string, email string")
    got = {x.seq: x.outcome for x in edits.insert_rows(t, r, edits.STUDENT_RULES).outcomes.collect()}
    assert got == want


def test_inventory_insert_defaults(spark):
    catalog = spark.createDataFrame([(1,), (2,), (3,)], "book_id long")
    inv = spark.createDataFrame([(1, 4, 2, "A1", True, T0)],
                                "book_id long, quantity long, available_quantity long, shelf_location string, "
                                "is_active boolean, last_update timestamp")
    rows = spark.createDataFrame([(1, 2, None, "B2"), (2, 9, 5, None), (3, 3, 5, None), (4, 1, 3, None)],
                                 "seq long, book_id long, quantity long, shelf_location string")
    res = edits.insert_rows(inv, rows, edits.inventory_rules(catalog))
    assert {x.seq: x.outcome for x in res.outcomes.collect()} == {
        1: "accepted", 2: "unknown_book_id", 3: "accepted", 4: "duplicate_book_id",
    }
    new = {x.book_id: (x.quantity, x.available_quantity, x.is_active) for x in res.table.collect()}
    assert new == {1: (4, 2, True), 2: (1, 1, True), 3: (5, 5, True)}


def test_patches_merge_per_key_and_move_availability(spark):
    catalog = spark.createDataFrame([(1,), (2,), (3,)], "book_id long")
    inv = spark.createDataFrame([(1, 4, 2, "A1", True, T0), (2, 3, 0, "A2", True, T0)],
                                "book_id long, quantity long, available_quantity long, shelf_location string, "
                                "is_active boolean, last_update timestamp")
    patches = spark.createDataFrame(
        [(1, 1, 6, None, None), (2, 1, None, None, "C9"), (3, 2, 1, None, None),
         (4, 3, 2, None, None), (5, None, 2, None, None), (6, 2, None, 7, None)],
        "seq long, book_id long, quantity long, available_quantity long, shelf_location string",
    )
    res = edits.patch_rows(inv, patches, edits.inventory_rules(catalog))
    got = {x.seq: x.outcome for x in res.outcomes.collect()}
    assert got == {1: "accepted", 2: "accepted", 3: "accepted", 4: "unknown_book_id",
                   5: "missing_book_id", 6: "accepted"}
    new = {x.book_id: (x.quantity, x.available_quantity, x.shelf_location) for x in res.table.collect()}
    assert new == {1: (6, 4, "C9"), 2: (1, 7, "A2")}


def test_patch_keeps_emails_unique(spark):
    t = spark.createDataFrame([(1, "A", "a@example.test", None, None, T0), (2, "B", "b@example.test", None, None, T0),
                               (3, "C", "c@example.test", None, None, T0), (4, "D", "d@example.test", None, None, T0)],
                              STUDENTS)
    patches = spark.createDataFrame(
        [(1, 1, "b@example.test", None),   # takes an e-mail that student 2 keeps
         (2, 2, None, "Bee"),              # changes only the name
         (3, 3, "x@example.test", None),   # two changes to one new e-mail: both refused ...
         (4, 4, "x@example.test", None),
         (5, 2, None, None),               # a patch that sets nothing
         (6, 1, None, "")],                # blanks the name of student 1 (merged with seq 1)
        "seq long, student_id long, email string, full_name string",
    )
    res = edits.patch_rows(t, patches, edits.STUDENT_RULES)
    assert {x.seq: x.outcome for x in res.outcomes.collect()} == {
        1: "missing_full_name", 2: "accepted", 3: "duplicate_email", 4: "duplicate_email", 5: "accepted",
        6: "missing_full_name",
    }
    assert {x.student_id: (x.full_name, x.email) for x in res.table.collect()} == {
        1: ("A", "a@example.test"), 2: ("Bee", "b@example.test"), 3: ("C", "c@example.test"),
        4: ("D", "d@example.test"),
    }


def test_patch_refusal_releases_nothing_it_held(spark):
    t = spark.createDataFrame([(1, "A", "a@example.test", None, None, T0), (2, "B", "b@example.test", None, None, T0),
                               (3, "C", "c@example.test", None, None, T0)], STUDENTS)
    # 2 moves to c@ (refused: 3 keeps it), so 2 keeps b@ and 1's move to b@ is refused too
    patches = spark.createDataFrame([(1, 1, "b@example.test"), (2, 2, "c@example.test")],
                                    "seq long, student_id long, email string")
    res = edits.patch_rows(t, patches, edits.STUDENT_RULES)
    assert {x.seq: x.outcome for x in res.outcomes.collect()} == {1: "duplicate_email", 2: "duplicate_email"}
    assert sorted(x.email for x in res.table.collect()) == ["a@example.test", "b@example.test", "c@example.test"]


def test_patch_can_clear_a_field_it_names(spark):
    t = spark.createDataFrame([(1, "A", "a@example.test", "math", None, T0)], STUDENTS)
    patches = spark.createDataFrame([(1, 1, None, ["department"])],
                                    "seq long, student_id long, department string, set_fields array<string>")
    res = edits.patch_rows(t, patches, edits.STUDENT_RULES)
    assert res.outcomes.first().outcome == "accepted"
    assert res.table.first().department is None


def test_delete_cascades_and_reports(spark):
    students = spark.createDataFrame([(1, "A", "a@example.test", None, None, T0),
                                      (2, "B", "b@example.test", None, None, T0)], STUDENTS)
    loans = spark.createDataFrame([(10, 1), (11, 2), (12, 1), (13, None)], "loan_id long, student_id long")
    keys = spark.createDataFrame([(1, 1), (2, 9), (3, 1), (4, None)], "seq long, student_id long")
    res = edits.delete_rows(students, keys, "student_id", {"loans": (loans, "student_id")})
    assert {x.seq: x.outcome for x in res.outcomes.collect()} == {
        1: "deleted", 2: "unknown_student_id", 3: "already_deleted", 4: "missing_student_id",
    }
    assert [x.student_id for x in res.table.collect()] == [2]
    assert sorted(x.loan_id for x in res.children["loans"].collect()) == [11, 13]
    assert res.children["loans"].filter(F.col("student_id") == 1).count() == 0
