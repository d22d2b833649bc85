"""What the batch, catalog and dashboard jobs write, recomputed in plain Python or from queries with SQL of their own."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfspark.operators import ml
from shelfspark.plans import analytics, batch, catalog, circulation
from shelfspark.plans import ml as models
from shelfspark.sources import files
from shelfspark.sources.tables import Tables
from tests.conftest import duck_for

DATA = pytest.mark.parametrize("data", ["sf_tiny", "odd_dir"])


def by_key(df, key="book_id"):
    rows = df.collect()
    found = {row[key]: row.asDict() for row in rows}
    assert len(found) == len(rows)
    return found


def count_of(con, sql):
    return con.execute(f"SELECT count(*) FROM ({sql.strip().rstrip(';')})").fetchone()[0]


@DATA
def test_catalog_feed(spark, request, data):
    data_dir = request.getfixturevalue(data)
    t = Tables(spark, data_dir)
    fields = catalog.cat.CATALOG_FEED_FIELDS
    raw = {tuple(row[c] for c in fields) for row in catalog.normalize_catalog_feed(spark, data_dir).collect()}
    shelved = Counter(row.book_id for row in t.to_read.collect())
    tagged = Counter(row.goodreads_book_id for row in t.book_tags.collect())
    names = {row.goodreads_book_id: row.top_tags for row in catalog.top_tag_names(spark, data_dir).collect()}
    feed = by_key(catalog.catalog_analytics_feed(spark, data_dir))
    assert set(feed) == {row[0] for row in raw if row[0] is not None}
    for book, row in feed.items():
        assert tuple(row[c] for c in fields) in raw
        assert row["to_read_count"] == shelved[book]
        assert row["tag_count"] == (tagged[row["goodreads_book_id"]] if row["goodreads_book_id"] is not None else 0)
        assert row["top_tags"] == names.get(row["goodreads_book_id"], [])
        counts = [math.log1p(row[c] or 0) for c in ("ratings_count", "work_ratings_count", "to_read_count")]
        score = 100 * (row["average_rating"] or 0) + 1200 * counts[0] + 800 * counts[1] + 500 * counts[2]
        assert row["global_popularity_score"] == pytest.approx(score)
    scores = [row["global_popularity_score"] for row in feed.values()]
    medium, high = np.quantile(scores, [0.80, 0.97])
    for row in feed.values():
        score, level = row["global_popularity_score"], row["global_popularity_level"]
        if min(abs(score - medium), abs(score - high)) > 1e-6:
            assert level == ("élevée" if score > high else "moyenne" if score > medium else "faible")


@DATA
def test_approximate_tiers_differ_only_near_the_cuts(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact = by_key(catalog.global_popularity_tiers(spark, data_dir))
    found = by_key(catalog.global_popularity_tiers_approx(spark, data_dir))
    assert set(found) == set(exact)
    scores = np.sort([row["global_popularity_score"] for row in exact.values()])
    for book, row in found.items():
        assert row["global_popularity_score"] == exact[book]["global_popularity_score"]
        if row["global_popularity_level"] != exact[book]["global_popularity_level"]:
            place = np.searchsorted(scores, row["global_popularity_score"]) / len(scores)
            assert min(abs(place - 0.80), abs(place - 0.97)) <= 0.01 + 1 / len(scores)


@DATA
def test_synced_snapshots(spark, request, data, tmp_path):
    data_dir = request.getfixturevalue(data)
    t = Tables(spark, data_dir)
    # Books that only one side has.
    t.book_catalog = t.book_catalog.where("book_id % 5 <> 0").union(
        t.book_catalog.limit(1).withColumn("book_id", F.lit(2**60 + 1)).select(t.book_catalog.columns)
    )
    new = {name: by_key(df) for name, df in catalog.sync_snapshots(t, str(tmp_path)).items()}
    feed = by_key(catalog.catalog_feed_of(t))
    as_of = spark.sql("SELECT timestamp '2026-02-01 00:00:00'").first()[0]

    old = by_key(t.book_catalog)
    assert set(new["book_catalog"]) == set(old) | set(feed)
    for book, row in new["book_catalog"].items():
        if book not in feed:
            assert row == old[book]
            continue
        created = old.get(book, {}).get("created_at") or as_of
        stamps = {"data_source": "kaggle_goodbooks", "is_active": True, "created_at": created, "updated_at": as_of}
        assert row == {c: feed[book][c] for c in catalog.cat.CATALOG_FEED_FIELDS} | stamps

    old = by_key(t.book_analytics)
    assert set(new["book_analytics"]) == set(old) | set(feed)
    local = ["local_loan_count", "local_active_loan_count", "local_late_count", "demand_score", "recommended_stock"]
    for book, row in new["book_analytics"].items():
        if book not in feed:
            assert row == old[book]
            continue
        assert json.loads(row["top_tags_json"]) == feed[book]["top_tags"]
        for c in ("to_read_count", "tag_count", "global_popularity_score", "global_popularity_level"):
            assert row[c] == feed[book][c]
        assert (row["avg_user_rating"], row["last_sync_at"]) == (feed[book]["average_rating"], as_of)
        assert [row[c] for c in local] == [old[book][c] if book in old else 0 for c in local]

    old = by_key(t.inventory)
    assert set(new["inventory"]) == set(old) | set(feed)
    for book, row in new["inventory"].items():
        kept = old.get(book, {"shelf_location": None, "is_active": True})
        assert (row["quantity"], row["available_quantity"]) == (kept.get("quantity") or 0, kept.get("available_quantity") or 0)
        assert (row["shelf_location"], row["is_active"]) == (kept["shelf_location"], kept["is_active"])


@DATA
def test_recent_refresh_changes_only_borrowed_books(spark, request, data):
    data_dir = request.getfixturevalue(data)
    t = Tables(spark, data_dir)
    recent = {row.book_id for row in t.loans.where(f"borrow_date >= '{circulation.RECENT_SINCE}'").collect()}
    recent &= {row.book_id for row in t.book_catalog.collect()}
    whole, old = by_key(circulation.refresh_local_analytics(spark, data_dir)), by_key(t.book_analytics)
    found = by_key(circulation.refresh_local_analytics_recent(spark, data_dir))
    assert set(found) == set(old) | recent
    for book, row in found.items():
        source = whole if book in recent else old
        assert row == {c: source[book][c] for c in row}


@DATA
def test_recommendation_catalog_takes_the_heaviest_tags(spark, request, data):
    data_dir = request.getfixturevalue(data)
    weights = defaultdict(list)
    for book, tag, weight in duck_for(data_dir).execute(analytics.BOOK_TAG_WEIGHTS_SQL).fetchall():
        weights[book].append((weight is None, -(weight or 0), tag, weight))
    dataset = by_key(analytics.build_ml_popularity_dataset(spark, data_dir))
    found = by_key(analytics.export_recommendation_catalog(spark, data_dir))
    assert set(found) == set(dataset)
    for book, row in found.items():
        assert [tuple(tag) for tag in row["tags"]] == [(tag, weight) for *_, tag, weight in sorted(weights[book])[:8]]
        assert {c: row[c] for c in dataset[book]} == dataset[book]


@DATA
def test_batch_counts(spark, request, data, tmp_path):
    data_dir = request.getfixturevalue(data)
    con = duck_for(data_dir)
    clean = {
        "books": analytics.CLEAN_BOOKS_SQL, "ratings": analytics.CLEAN_RATINGS_SQL, "tags": analytics.CLEAN_TAGS_SQL,
        "book_tags": analytics.CLEAN_BOOK_TAGS_SQL, "to_read": analytics.CLEAN_TO_READ_SQL,
    }
    raw = {name: count_of(con, f"SELECT * FROM {name}") for name in clean}
    kept = {name: count_of(con, sql) for name, sql in clean.items()}
    profile = by_key(batch.profile_raw_sources(spark, data_dir), "source")
    for name in clean:
        columns = [row[0] for row in con.execute(f"DESCRIBE {name}").fetchall()]
        assert (profile[name]["row_count"], profile[name]["column_count"]) == (raw[name], len(columns))
        assert set(profile[name]["columns"]) == set(columns)
    report = by_key(batch.clean_raw_tables(spark, data_dir), "source")
    assert {n: (r["raw_rows"], r["clean_rows"], r["removed_rows"]) for n, r in report.items()} == {
        n: (raw[n], kept[n], raw[n] - kept[n]) for n in clean
    }

    outputs = {row.output: row.row_count for row in batch.build_analytics(spark, data_dir, str(tmp_path)).collect()}
    sql = {
        "books_enriched": analytics.ENRICHED_BOOKS_SQL, "tag_usage": analytics.TAG_USAGE_SQL,
        "user_profiles": analytics.USER_PROFILES_SQL, "top_books": analytics.TOP_RATED_BOOKS_SQL,
        "top_tags": analytics.TOP_TAGS_SQL, "rating_distribution": analytics.RATING_DISTRIBUTION_SQL,
        "user_activity": analytics.TOP_RATERS_SQL, "ml_popularity_dataset": analytics.ML_POPULARITY_DATASET_SQL,
        "recommendation_catalog": analytics.ML_POPULARITY_DATASET_SQL,
    }
    expected = {name: count_of(con, statement) for name, statement in sql.items()}
    expected |= {f"{name}_clean": n for name, n in kept.items()} | {"profile": len(clean)}
    assert outputs.pop("dashboard_summary") == spark.read.parquet(f"{tmp_path}/dashboard_entries").count()
    assert outputs == expected


@DATA
def test_analytics_dashboard_and_reports(spark, request, data, tmp_path):
    data_dir = request.getfixturevalue(data)
    entries = analytics.export_dashboard_summary(spark, data_dir, str(tmp_path)).collect()
    found = {name: {} for name in analytics.DASHBOARD_SECTIONS}
    for row in entries:
        found[row.section][row.position] = (row["item"], row["value"])
    listed = {
        "top_books": (analytics.top_rated_books, "book_id", "rating_count"),
        "top_tags": (analytics.top_tags, "tag_name", "usage_count"),
        "top_users": (analytics.top_raters, "user_id", "ratings_given"),
    }
    for section, (query, item, value) in listed.items():
        rows = query(spark, data_dir).where("rank <= 10").collect()
        assert found[section] == {row["rank"]: (str(row[item]), row[value]) for row in rows}
    ratings = analytics.rating_distribution(spark, data_dir).orderBy("rating").collect()
    assert found["ratings"] == {at: (str(row["rating"]), row["count"]) for at, row in enumerate(ratings, 1)}
    levels = {row["popularity_level"]: row["count"] for row in analytics.popularity_level_distribution(spark, data_dir).collect()}
    assert dict(found["levels"].values()) == levels
    assert dict(found["totals"].values()) == analytics.corpus_totals(spark, data_dir).first().asDict()
    for section in analytics.DASHBOARD_SECTIONS:
        document = files.read_report(spark, f"{tmp_path}/dashboard_summary", section).collect()
        assert {row.position: (row["item"], row["value"]) for row in document} == found[section]

    written = analytics.publish_analytics_reports(spark, data_dir, str(tmp_path)).collect()
    queries = [analytics.top_rated_books, analytics.top_tags, analytics.rating_distribution, analytics.top_raters]
    assert [row.report for row in written] == analytics.REPORTS
    for row, query in zip(written, queries):
        rows = query(spark, data_dir)
        back = files.read_csv_records(spark, f"{tmp_path}/{row.report}", rows.schema).drop("skipped_record").collect()
        assert row.rows_written == len(back) and sorted(map(str, back)) == sorted(map(str, rows.collect()))


@DATA
def test_library_dashboards(spark, request, data):
    data_dir = request.getfixturevalue(data)

    def sections(df):
        found = defaultdict(dict)
        for row in df.collect():
            found[row.section][row.position] = (row["item"], row["value"])
        return found

    def ranked(query, item, value, k):
        rows = query(spark, data_dir).where(f"rank <= {k}").collect()
        return {row["rank"]: (str(row[item]), row[value]) for row in rows}

    staff = sections(circulation.librarian_dashboard(spark, data_dir))
    assert dict(staff["kpis"].values()) == circulation.librarian_kpis(spark, data_dir).first().asDict()
    status = {row["status"]: row["count"] for row in circulation.loan_status_breakdown(spark, data_dir).collect()}
    assert {item: value for item, value in staff["status"].values() if value} == {k: v for k, v in status.items() if v}
    assert staff["top_borrowed"] == ranked(catalog.top_borrowed_books, "book_id", "loan_count", 10)
    assert staff["lowest_stock"] == ranked(catalog.lowest_stock, "book_id", "available_quantity", 10)
    late = circulation.overdue_loans(spark, data_dir).orderBy("loan_id").limit(10).collect()
    assert staff["overdue"] == {at: (str(row.loan_id), row.days_late) for at, row in enumerate(late, 1)}

    public = sections(circulation.public_dashboard_summary(spark, data_dir))
    assert dict(public["summary"].values()) == pytest.approx(circulation.library_summary(spark, data_dir).first().asDict())
    assert public["top_borrowed"] == ranked(catalog.top_borrowed_books, "title", "loan_count", 5)
    assert public["top_popular"] == ranked(catalog.top_popular_books, "title", "global_popularity_score", 5)


@DATA
def test_label_indexes_follow_code_points(spark, request, data):
    rows = models.encode_popularity_labels(spark, request.getfixturevalue(data)).collect()
    order = sorted({row.popularity_level for row in rows})
    assert rows and all(order[row.label_index] == row.popularity_level for row in rows)


def test_features_with_bad_and_missing_values(spark):
    df = spark.createDataFrame([(1, "2.5", float("nan"), None), (2, "many", 4.0, "7")], "book_id long, a string, b double, t string")
    found = ml.prepare_features(df, ["a", "b", "absent"], target="t", keep=["book_id"]).collect()
    assert [tuple(row) for row in found] == [(1, 2.5, 0.0, 0.0, 0.0), (2, 0.0, 4.0, 0.0, 7.0)]


def test_training_table_from_its_csv_copy(spark, tmp_path):
    df = spark.createDataFrame([(1, 'a "quoted",\ntitle', 2.5)], "book_id int, title string, score double")
    files.write_csv(df, f"{tmp_path}/copy")
    found = models.load_training_table(spark, f"{tmp_path}/absent", f"{tmp_path}/copy", ["book_id", "score"])
    assert found.collect() == df.collect()
    with pytest.raises(ValueError, match="level"):
        models.load_training_table(spark, f"{tmp_path}/absent", f"{tmp_path}/copy", ["book_id", "level"])
