"""Batches of record edits: the student register and the stock rows.

Each job reads the snapshot and the edit feed of a data folder and writes the new snapshots, and one outcome per edit,
to a fresh location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfspark.operators import register, stock_edits
from shelfspark.session import new_output_dir
from shelfspark.sources import files
from shelfspark.sources.tables import Tables


def _written(df: DataFrame, path: str) -> DataFrame:
    files.write_table(df, path)
    return files.read_table(df.sparkSession, path, df.schema)


def apply_student_edits(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The register after all edits. Also written: outcomes, students, and loans without those of deleted students."""
    t, out = Tables(spark, data_dir), out_dir or new_output_dir(spark, "apply_student_edits")
    done = register.edit_students(t.student_edits, t.students)
    outcomes = _written(done.outcomes, f"{out}/outcomes")
    gone = outcomes.where("op = 'delete' and outcome = 'accepted'").select("student_id").distinct()
    files.write_table(t.loans.join(gone, "student_id", "left_anti").select(t.loans.columns), f"{out}/loans")
    return _written(done.students, f"{out}/students")


def register_students(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One outcome per registration; other edits are ignored. The register with the new students is written."""
    t, out = Tables(spark, data_dir), out_dir or new_output_dir(spark, "register_students")
    done = register.edit_students(t.student_edits.where("op = 'insert'"), t.students)
    files.write_table(done.students, f"{out}/students")
    return _written(done.outcomes.select("seq", "student_id", "email", "outcome"), f"{out}/outcomes")


def edit_inventory(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One outcome per stock edit, with the book's stock right after it. The new inventory is written."""
    t, out = Tables(spark, data_dir), out_dir or new_output_dir(spark, "edit_inventory")
    done = stock_edits.edit_inventory(t.inventory_edits, t.inventory, t.book_catalog)
    files.write_table(done.inventory, f"{out}/inventory")
    return _written(done.outcomes, f"{out}/outcomes")
