"""Edits to the student register, applied in order under two unique keys: the student's id and e-mail.

An edit can only depend on earlier ones that touch the same id or e-mail, also through others: an e-mail may be freed by
one student and taken by the next. Edits and the students they meet are therefore split into groups that share no id and
no e-mail, and each group is replayed on its own.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.groups import linked_groups
from shelfspark.session import cut_lineage

FIELDS = ("full_name", "email", "department", "level")

#: Stands before the first edit, for a student whom the batch finds.
STORED = "stored"


@dataclass
class RegisterEdits:
    """``outcomes`` has one row per edit; ``students`` is the register after the last one."""

    outcomes: DataFrame
    students: DataFrame


class Register:
    """The students of one group."""

    def __init__(self):
        self.students: dict[int, dict] = {}
        self.holders: dict[str, set[int]] = defaultdict(set)

    def apply(self, edit: dict) -> str:
        """Apply one edit; returns ``accepted`` or why it is refused."""
        return getattr(self, f"_{edit['op']}")(edit["student_id"], edit)

    def _stored(self, key: int, edit: dict) -> str:
        self.students[key] = {name: edit[name] for name in (*FIELDS, "created")}
        self.holders[edit["email"]].add(key)
        return "accepted"

    def _insert(self, key: int, edit: dict) -> str:
        if not edit["full_name"] or not edit["email"]:
            return "missing_field"
        if key in self.students:
            return "id_taken"
        if self.holders[edit["email"]]:
            return "email_taken"
        return self._stored(key, edit)

    def _patch(self, key: int, edit: dict) -> str:
        if key not in self.students:
            return "unknown_student"
        new = {name: edit[name] for name in FIELDS if name in (edit["set_fields"] or ())}
        if not edit["set_fields"]:
            return "empty_patch"
        if any(name in new and new[name] is None for name in ("full_name", "email")):
            return "missing_field"
        if "email" in new and self.holders[new["email"]] - {key}:
            return "email_taken"
        student = self.students[key]
        self.holders[student["email"]].discard(key)
        student.update(new)
        self.holders[student["email"]].add(key)
        return "accepted"

    def _delete(self, key: int, edit: dict) -> str:
        if key not in self.students:
            return "unknown_student"
        self.holders[self.students.pop(key)["email"]].discard(key)
        return "accepted"


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Outcomes of edits that are sorted by group and place, and after each group's last edit the students it leaves."""
    register, group = Register(), None

    def left() -> list[dict]:
        return [{"student_id": key, **student} for key, student in register.students.items()]

    for batch in batches:
        rows = []
        for edit in batch.to_pylist():
            if edit["group"] != group:
                rows += left()
                register, group = Register(), edit["group"]
            outcome = register.apply(edit)
            if edit["op"] != STORED:
                rows.append({"seq": edit["seq"], "op": edit["op"], "student_id": edit["student_id"], "email": edit["email"], "outcome": outcome})
        yield pa.RecordBatch.from_pylist(rows, _REPLAYED)
    yield pa.RecordBatch.from_pylist(left(), _REPLAYED)


_REPLAYED = pa.schema([
    ("seq", pa.int64()), ("op", pa.string()), ("student_id", pa.int64()), ("outcome", pa.string()),
    *[(name, pa.string()) for name in FIELDS], ("created", pa.int64()),
])


def edit_students(edits: DataFrame, students: DataFrame) -> RegisterEdits:
    """Apply inserts, patches and deletes, one per distinct ``seq``, each on the register that the earlier ones left.

    Refusals, the first that applies: ``unknown_op``; ``missing_id``; for an insert ``missing_field`` (name or e-mail null
    or empty), ``id_taken``, ``email_taken``; for a patch ``unknown_student``, ``empty_patch``, ``missing_field`` (name or
    e-mail set to null), ``email_taken``; for a delete ``unknown_student``. A refused edit changes nothing. E-mails are
    compared as written.

    Edits of one group are read one after another, in batches. Only the group's current students are held in memory.
    """
    asked = edits.dropDuplicates(["seq"])
    refusal = (F.when(~F.coalesce(F.col("op").isin("insert", "patch", "delete"), F.lit(False)), "unknown_op")
               .when(F.col("student_id").isNull(), "missing_id"))
    refused = asked.withColumn("outcome", refusal).where("outcome is not null")
    possible = asked.where(refusal.isNull())
    claims = (F.col("op") == "insert") | F.array_contains("set_fields", F.lit("email"))
    emails = possible.where(claims).select("email").where("email is not null").distinct()
    ids = possible.select("student_id").distinct()
    met = students.join(ids.withColumn("_edited", F.lit(True)), "student_id", "left")
    met = met.join(emails.withColumn("_wanted", F.lit(True)), "email", "left")
    touched = cut_lineage(met.where("_edited or _wanted").select(students.columns))

    student, email = F.xxhash64(F.lit("student"), "student_id"), F.xxhash64(F.lit("email"), "email")
    claimed = F.when(claims & F.col("email").isNotNull(), email).otherwise(student)
    links = possible.select(student.alias("a"), claimed.alias("b")).union(touched.select(student, email))
    groups = linked_groups(links)

    columns = ["seq", "op", "student_id", *FIELDS]
    history = possible.select(*columns, "set_fields", F.unix_micros("ts").alias("created")).unionByName(
        touched.select("student_id", *FIELDS, F.lit(STORED).alias("op"), F.unix_micros("created_at").alias("created")),
        allowMissingColumns=True,
    )
    grouped = history.withColumn("node", student).join(groups, "node").drop("node")
    sorted_ = grouped.repartition("group").sortWithinPartitions("group", F.col("seq").asc_nulls_first())
    schema = "seq long, op string, student_id long, outcome string, full_name string, email string, department string, level string, created long"
    replayed = cut_lineage(sorted_.mapInArrow(_replay, schema))

    outcome = ["seq", "op", "student_id", "email", "outcome"]
    outcomes = replayed.where("outcome is not null").select(outcome).union(refused.select(outcome))
    left = replayed.where("outcome is null").withColumn("created_at", F.timestamp_micros("created")).select(students.columns)
    return RegisterEdits(outcomes, students.join(touched.select("student_id"), "student_id", "left_anti").select(students.columns).union(left))
