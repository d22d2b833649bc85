"""Validated row edits of a snapshot table: append, partial update and delete with cascade.

An edit batch carries a ``seq`` column that orders its rows. Each function
returns one outcome row per edit and the new table; nothing is updated in
place. Checks are joins and per-value aggregates over the whole batch, so many
edits of one key are pre-combined before the shuffle.

Inserts give the same result as applying the rows one at a time in ``seq``
order: a row is refused when a required field is missing or blank, a parent
does not exist, or a unique value is already in the table or was taken by an
earlier *accepted* row of the batch. A refused row takes nothing, so a later
row may still claim its values.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.session import cut_lineage


@dataclass
class Rules:
    """What an edit of one table must respect.

    ``key`` identifies a row and is always required and unique. ``required``
    fields must be non-null and, for strings, non-blank. ``unique`` fields are
    unique across the table (nulls never clash). ``parents`` maps a column to
    (parent table, parent key): a non-null value must exist there. ``defaults``
    fill an absent or null column on insert; ``derived`` then fills a null
    column from an expression over the row (for example all copies available).
    ``moves_with`` names, per column, the column whose change it follows when a
    patch does not set it, floored at 0.
    """

    key: str
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    parents: dict[str, tuple[DataFrame, str]] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)
    derived: dict[str, Column] = field(default_factory=dict)
    moves_with: dict[str, str] = field(default_factory=dict)


@dataclass
class EditResult:
    outcomes: DataFrame
    table: DataFrame


STUDENT_RULES = Rules(key="student_id", required=("full_name", "email"), unique=("email",))


def inventory_rules(catalog: DataFrame) -> Rules:
    """A new stock row belongs to a catalog book, owns one copy by default and has every copy on the shelf."""
    return Rules(
        key="book_id",
        parents={"book_id": (catalog, "book_id")},
        defaults={"quantity": 1, "is_active": True},
        derived={"available_quantity": F.col("quantity")},
        moves_with={"available_quantity": "quantity"},
    )


def _missing(c: str, dtype: str) -> Column:
    col = F.col(c)
    return col.isNull() | (F.trim(col) == F.lit("")) if dtype == "string" else col.isNull()


def _conform(table: DataFrame, rows: DataFrame, rules: Rules) -> DataFrame:
    """Rows with every table column, typed as the table, defaults and derived values applied."""
    cols = []
    for f in table.schema.fields:
        value = F.col(f.name) if f.name in rows.columns else F.lit(None)
        if f.name in rules.defaults:
            value = F.coalesce(value.cast(f.dataType), F.lit(rules.defaults[f.name]).cast(f.dataType))
        cols.append(value.cast(f.dataType).alias(f.name))
    out = rows.select(F.col("seq"), *cols)
    for name, expr in rules.derived.items():
        out = out.withColumn(name, F.coalesce(F.col(name), expr.cast(table.schema[name].dataType)))
    return out


def _row_problem(conformed: DataFrame, table: DataFrame, rules: Rules) -> DataFrame:
    """Add ``_reason``: the first check that fails regardless of other rows of the batch."""
    types = dict(table.dtypes)
    j = conformed
    for c, (parent, pkey) in rules.parents.items():
        known = parent.select(F.col(pkey).alias(c)).filter(F.col(c).isNotNull()).distinct()
        j = j.join(known.withColumn(f"_has_{c}", F.lit(True)), c, "left")
    for c in (rules.key,) + tuple(rules.unique):
        taken = table.select(c).filter(F.col(c).isNotNull()).distinct()
        j = j.join(taken.withColumn(f"_taken_{c}", F.lit(True)), c, "left")
    reason = None
    checks = [(F.col(rules.key).isNull(), f"missing_{rules.key}")]
    checks += [(_missing(c, types[c]), f"missing_{c}") for c in rules.required]
    checks += [(F.col(f"_has_{c}").isNull() & F.col(c).isNotNull(), f"unknown_{c}") for c in rules.parents]
    checks += [(F.col(f"_taken_{c}").isNotNull(), f"duplicate_{c}") for c in (rules.key,) + tuple(rules.unique)]
    for cond, label in checks:
        reason = F.when(cond, F.lit(label)) if reason is None else reason.when(cond, F.lit(label))
    return j.withColumn("_reason", reason)


def _resolve_batch(candidates: DataFrame, uniques: list[str]) -> DataFrame:
    """``seq`` and ``_reason`` (null when accepted) for rows that passed the per-row checks.

    A row is decided once every earlier row sharing one of its values is
    decided: it is refused when one of those was accepted, otherwise it is
    accepted. Each round decides at least the earliest open row, and usually
    the whole batch in one or two rounds.
    """
    spark = candidates.sparkSession
    open_rows = candidates.select("seq", *uniques)
    decided = spark.createDataFrame([], "seq long, _reason string")
    while True:
        for c in uniques:
            m = open_rows.filter(F.col(c).isNotNull()).groupBy(c).agg(F.min("seq").alias(f"_first_{c}"))
            open_rows = open_rows.join(m, c, "left")
        earliest = [F.coalesce(F.col(f"_first_{c}") == F.col("seq"), F.lit(True)) for c in uniques]
        first_open = earliest[0]
        for e in earliest[1:]:
            first_open = first_open & e
        accepted = open_rows.filter(first_open).select("seq", *uniques)
        accepted = cut_lineage(accepted)
        if accepted.limit(1).count() == 0:
            break
        rest = open_rows.filter(~first_open).select("seq", *uniques)
        refused = None
        for c in uniques:
            claimed = accepted.filter(F.col(c).isNotNull()).groupBy(c).agg(F.min("seq").alias("_by"))
            hit = rest.join(claimed, c, "inner").filter(F.col("_by") < F.col("seq")).select(
                "seq", F.lit(f"duplicate_{c}").alias("_reason")
            )
            refused = hit if refused is None else refused.unionByName(hit)
        refused = cut_lineage(refused.groupBy("seq").agg(F.min("_reason").alias("_reason")))
        decided = decided.unionByName(accepted.select("seq", F.lit(None).cast("string").alias("_reason")))
        decided = decided.unionByName(refused)
        open_rows = cut_lineage(rest.join(refused.select("seq"), "seq", "left_anti"))
        if open_rows.limit(1).count() == 0:
            break
    return decided


def insert_rows(table: DataFrame, rows: DataFrame, rules: Rules) -> EditResult:
    """Append the accepted rows; one outcome per distinct ``seq``: ``accepted`` or the first refusal."""
    conformed = _conform(table, rows.dropDuplicates(["seq"]), rules)
    checked = cut_lineage(_row_problem(conformed, table, rules))
    uniques = [rules.key] + [c for c in rules.unique if c != rules.key]
    batch = _resolve_batch(checked.filter(F.col("_reason").isNull()), uniques)
    decision = checked.select("seq", "_reason").join(
        batch.withColumnRenamed("_reason", "_batch_reason"), "seq", "left"
    ).select("seq", F.coalesce("_reason", "_batch_reason").alias("_reason"))
    outcomes = checked.select("seq", rules.key).join(decision, "seq").select(
        "seq", rules.key, F.coalesce("_reason", F.lit("accepted")).alias("outcome")
    )
    added = conformed.join(decision.filter(F.col("_reason").isNull()), "seq", "left_semi").select(*table.columns)
    return EditResult(outcomes, table.unionByName(added))


def patch_rows(table: DataFrame, patches: DataFrame, rules: Rules) -> EditResult:
    """Partially update existing rows.

    A field is set when the patch names it in ``set_fields`` (an array column),
    or, without that column, when the patch gives it a non-null value. Several
    patches of one key merge field by field, the latest ``seq`` winning, and
    are checked and applied once. A field in ``moves_with`` that no patch sets
    moves by the change of the field it follows, floored at 0. Refusals:
    unknown key, a required field set to missing, an unknown parent, or a
    unique value that another row holds after the batch (two patched rows
    that would share a value are both refused).
    """
    patches = patches.dropDuplicates(["seq"])
    fields = [c for c in table.columns if c != rules.key and c in patches.columns]
    has_set = "set_fields" in patches.columns

    def given(c: str) -> Column:
        return F.array_contains("set_fields", F.lit(c)) if has_set else F.col(c).isNotNull()

    merged = patches.groupBy(rules.key).agg(
        F.max("seq").alias("_last_seq"),
        *[F.max_by(F.col(c), F.when(given(c), F.col("seq"))).alias(c) for c in fields],
        *[F.max(given(c).cast("int")).alias(f"_set_{c}") for c in fields],
    )
    old = table.select(*[F.col(c).alias(c if c == rules.key else f"_old_{c}") for c in table.columns])
    j = merged.join(old.withColumn("_exists", F.lit(True)), rules.key, "left")
    new_values = {}
    for c in table.columns:
        if c == rules.key:
            continue
        set_c = F.coalesce(F.col(f"_set_{c}"), F.lit(0)) == 1 if c in fields else None
        if c in rules.moves_with and rules.moves_with[c] in fields:
            f = rules.moves_with[c]
            moved = F.greatest(
                F.col(f"_old_{c}") + F.coalesce(F.col(f), F.col(f"_old_{f}")) - F.col(f"_old_{f}"), F.lit(0)
            )
            fallback = F.when(F.coalesce(F.col(f"_set_{f}"), F.lit(0)) == 1, moved).otherwise(F.col(f"_old_{c}"))
        else:
            fallback = F.col(f"_old_{c}")
        value = fallback if set_c is None else F.when(set_c, F.col(c)).otherwise(fallback)
        new_values[c] = value.cast(table.schema[c].dataType)
    applied = j.select(
        rules.key, "_last_seq", "_exists", *[v.alias(c) for c, v in new_values.items()],
        *[F.col(f"_old_{c}") for c in rules.unique],
    )

    types = dict(table.dtypes)
    for c, (parent, pkey) in rules.parents.items():
        known = parent.select(F.col(pkey).alias(c)).filter(F.col(c).isNotNull()).distinct()
        applied = applied.join(known.withColumn(f"_has_{c}", F.lit(True)), c, "left")
    reason = F.when(F.col("_exists").isNull(), F.lit(f"unknown_{rules.key}"))
    for c in rules.required:
        reason = reason.when(_missing(c, types[c]), F.lit(f"missing_{c}"))
    for c in rules.parents:
        reason = reason.when(F.col(c).isNotNull() & F.col(f"_has_{c}").isNull(), F.lit(f"unknown_{c}"))
    applied = cut_lineage(applied.withColumn("_reason", reason))
    refused = applied.filter(F.col("_reason").isNotNull()).select(rules.key, "_reason")
    if rules.unique:
        refused = _refuse_clashes(table, applied, refused, merged.select(rules.key), rules)
    checked = applied.drop("_reason").join(refused, rules.key, "left")

    accepted = checked.filter(F.col("_reason").isNull() & F.col("_exists").isNotNull()).select(*table.columns)
    new_table = table.join(accepted.select(rules.key), rules.key, "left_anti").unionByName(accepted)
    outcomes = patches.select("seq", rules.key).join(
        checked.select(rules.key, "_reason"), rules.key, "left"
    ).select(
        "seq", rules.key,
        F.when(F.col(rules.key).isNull(), F.lit(f"missing_{rules.key}"))
        .otherwise(F.coalesce("_reason", F.lit("accepted")))
        .alias("outcome"),
    )
    return EditResult(outcomes, new_table)


def _refuse_clashes(table: DataFrame, applied: DataFrame, refused: DataFrame, patched_keys: DataFrame,
                    rules: Rules) -> DataFrame:
    """Add refusals of patches that change a unique value to one another row holds after the batch.

    A refused patch leaves its row's old values, which may in turn clash with
    an accepted change, so the check repeats until no new refusal appears.
    """
    key = rules.key
    kept = table.join(patched_keys, key, "left_anti").select(key, *rules.unique)
    existing = applied.filter(F.col("_exists").isNotNull())
    while True:
        state = existing.join(refused.withColumn("_refused", F.lit(True)).select(key, "_refused"), key, "left")
        final = state.select(
            key, F.col("_refused").isNull().alias("_open"),
            *[F.when(F.col("_refused").isNull(), F.col(c)).otherwise(F.col(f"_old_{c}")).alias(c) for c in rules.unique],
            *[(~F.col(c).eqNullSafe(F.col(f"_old_{c}"))).alias(f"_changes_{c}") for c in rules.unique],
        )
        holders = final.select(key, *rules.unique).unionByName(kept)
        newly = None
        for c in rules.unique:
            counts = holders.filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
            hit = final.filter(F.col("_open") & F.coalesce(F.col(f"_changes_{c}"), F.lit(False))).join(
                counts.filter(F.col("_n") > 1), c, "left_semi"
            ).select(key, F.lit(f"duplicate_{c}").alias("_reason"))
            newly = hit if newly is None else newly.unionByName(hit)
        newly = cut_lineage(newly.groupBy(key).agg(F.min("_reason").alias("_reason")))
        if newly.limit(1).count() == 0:
            return refused
        refused = cut_lineage(refused.unionByName(newly))


@dataclass
class DeleteResult:
    outcomes: DataFrame
    table: DataFrame
    children: dict[str, DataFrame]


def delete_rows(table: DataFrame, keys: DataFrame, key: str,
                cascade: dict[str, tuple[DataFrame, str]] | None = None) -> DeleteResult:
    """Delete rows by key; report unknown keys; remove dependent rows of each child table.

    ``keys`` has ``seq`` and ``key``. ``cascade`` maps a child name to (child
    table, column holding the key); children lose every row pointing at a
    deleted key.
    """
    asked = keys.dropDuplicates(["seq"]).select("seq", key)
    known = table.select(key).filter(F.col(key).isNotNull()).distinct().withColumn("_known", F.lit(True))
    j = asked.join(known, key, "left")
    first = j.filter(F.col("_known").isNotNull()).groupBy(key).agg(F.min("seq").alias("_first"))
    outcomes = j.join(first, key, "left").select(
        "seq", key,
        F.when(F.col(key).isNull(), F.lit(f"missing_{key}"))
        .when(F.col("_known").isNull(), F.lit(f"unknown_{key}"))
        .when(F.col("_first") < F.col("seq"), F.lit("already_deleted"))
        .otherwise(F.lit("deleted"))
        .alias("outcome"),
    )
    gone = first.select(key)
    children = {
        name: child.join(gone.withColumnRenamed(key, col), col, "left_anti")
        for name, (child, col) in (cascade or {}).items()
    }
    return DeleteResult(outcomes, table.join(gone, key, "left_anti"), children)
