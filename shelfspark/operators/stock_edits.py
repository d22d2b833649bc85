"""Edits to stock rows, applied in order: inserts, patches and deletes, with availability following the quantity.

No edit waits for the one before it. Whether a book has a stock row before an edit follows from the last insert or delete
before it. Its quantity and shelf are those set last. Its available copies are those set last, moved by all changes of the
quantity since, but never below zero. With q the quantity and a the available copies when they were set, and q1 ... qn the
quantities since, they are

    qn - min(q - a, q1, ..., qn)

so a running minimum gives them. All of these are running values, for which the history of one book can be split over
tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.operators.running import in_pieces, with_running

OPS = ("insert", "patch", "delete")

#: Stands before the first edit, for the stock row that the batch finds.
STORED = "stored"


@dataclass
class StockEdits:
    outcomes: DataFrame
    inventory: DataFrame


def _named(field: str) -> Column:
    return F.coalesce(F.array_contains("set_fields", F.lit(field)), F.lit(False))


def _or_zero(column: str | Column) -> Column:
    return F.coalesce(column, F.lit(0))


def edit_inventory(edits: DataFrame, inventory: DataFrame, catalog: DataFrame) -> StockEdits:
    """One outcome per distinct ``seq`` with the stock right after it, and the inventory after the last edit.

    Refusals, the first that applies: ``unknown_op``; ``missing_id``; ``unknown_book`` or ``exists`` for an insert;
    ``no_inventory`` for a patch or delete; ``empty_patch``. A refused edit changes nothing.
    """
    known = catalog.select("book_id").where("book_id is not null").distinct().withColumn("_known", F.lit(True))
    asked = edits.dropDuplicates(["seq"]).join(known, "book_id", "left")
    op = F.col("op")
    asked = asked.withColumn("_refusal", F.when(~F.coalesce(op.isin(*OPS), F.lit(False)), "unknown_op")
                             .when(F.col("book_id").isNull(), "missing_id")
                             .when((op == "insert") & F.col("_known").isNull(), "unknown_book")).drop("_known")
    refused = asked.where("_refusal is not null")
    possible = asked.where("_refusal is null").drop("_refusal").withColumn("is_active", F.lit(True))
    edited = possible.select("book_id").distinct()
    found = inventory.join(edited, "book_id", "left_semi").withColumn("op", F.lit(STORED)).withColumnRenamed("last_update", "ts")
    history = possible.unionByName(found, allowMissingColumns=True)
    # Places in the history: the stored row comes before all edits.
    history = in_pieces(history.withColumn("_at", F.coalesce("seq", F.lit(-(2**63)))), "book_id", "_at")

    starts = op.isin("insert", STORED)
    judged = with_running(history, ["book_id"], "_at", last={"_row": F.when(starts, True).when(op == "delete", False)}, before=True)
    has_row = F.coalesce("_row", F.lit(False))
    judged = judged.withColumn("outcome", F.when((op == "insert") & has_row, "exists")
                               .when(op.isin("patch", "delete") & ~has_row, "no_inventory")
                               .when((op == "patch") & (_or_zero(F.size("set_fields")) <= 0), "empty_patch")
                               .otherwise("accepted"))

    accepted = F.col("outcome") == "accepted"
    quantity = F.when(op == "insert", F.coalesce("quantity", F.lit(1))).otherwise(F.col("quantity"))
    available = F.when(op == "insert", quantity).otherwise(F.col("available_quantity"))
    patched = accepted & (op == "patch")
    placed = with_running(judged, ["book_id"], "_at", last={
        "_quantity": F.when((accepted & starts) | (patched & _named("quantity")), F.struct(quantity.alias("value"))),
        "_shelf": F.when((accepted & starts) | (patched & _named("shelf_location")), F.struct(F.col("shelf_location").alias("value"))),
        "_set": F.when((accepted & starts) | (patched & _named("available_quantity")),
                       F.struct(F.col("_at").alias("at"), available.alias("value"))),
        "_active": F.when(accepted & starts, F.struct(F.col("is_active").alias("value"))),
        "_changed": F.when(accepted, F.struct(F.col("ts").alias("value"))),
        "_exists": F.when(accepted & starts, True).when(accepted & (op == "delete"), False),
    })

    now, moved = _or_zero(F.col("_quantity.value")), patched & _named("quantity") & ~_named("available_quantity")
    placed = placed.withColumn("_since", F.coalesce("_set.at", F.lit(-(2**63))))
    runs = with_running(
        placed, ["book_id", "_since"], "_at", last={"_moved": F.when(moved, True)},
        least={"_least": F.when(F.col("_set.at") == F.col("_at"), now - _or_zero(F.col("_set.value"))).when(moved, now)},
    )
    state = runs.select(
        "seq", "op", "book_id", "outcome", "_at", "_exists", F.col("_quantity.value").alias("quantity"),
        F.when(F.col("_moved"), now - F.col("_least")).otherwise(F.col("_set.value")).alias("available_quantity"),
        F.col("_shelf.value").alias("shelf_location"), F.col("_active.value").alias("is_active"),
        F.col("_changed.value").alias("last_update"),
    )

    stock = ["quantity", "available_quantity", "shelf_location"]
    shown = (F.col("outcome") == "accepted") & (op != "delete")
    outcomes = state.where(op != STORED).select("seq", "op", "book_id", "outcome", *[F.when(shown, F.col(c)).alias(c) for c in stock])
    nothing = [F.lit(None).cast(inventory.schema[c].dataType).alias(c) for c in stock]
    outcomes = outcomes.unionByName(refused.select("seq", "op", "book_id", F.col("_refusal").alias("outcome"), *nothing))
    final = state.groupBy("book_id").agg(F.max_by(F.struct("_exists", *[c for c in inventory.columns if c != "book_id"]), "_at").alias("_last"))
    left = final.where("_last._exists").select("book_id", "_last.*").select(inventory.columns)
    return StockEdits(outcomes, inventory.join(edited, "book_id", "left_anti").unionByName(left))
