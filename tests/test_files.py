"""CSV files keep text as it is, and tables with missing columns are refused."""

from __future__ import annotations

import pytest
from pyspark.sql.types import StructType

from shelfspark.operators.delivered_catalog import clean
from shelfspark.plans import feeds
from shelfspark.schemas import RAW_FEEDS, SCHEMAS
from shelfspark.sources import files
from shelfspark.sources.tables import load_table


def test_csv_keeps_line_breaks_quotes_and_outer_spaces(spark, tmp_path):
    rows = [(1, ' padded "title" '), (2, "two\nlines, one title"), (3, "\ttabs\t")]
    df = spark.createDataFrame(rows, "id long, title string")
    files.write_csv(df, str(tmp_path / "titles"), single_file=True)
    back = files.read_csv_quoted(spark, str(tmp_path / "titles"), df.schema)
    assert sorted(map(tuple, back.collect())) == rows


def test_missing_column_is_named(spark, tmp_path):
    spark.createDataFrame([(1,)], "tag_id long").write.parquet(str(tmp_path / "tags.parquet"))
    with pytest.raises(ValueError, match="tag_name"):
        load_table(spark, str(tmp_path), "tags")


def test_csv_records_keep_every_text_and_set_long_ones_aside(spark, tmp_path):
    texts = [None, "", " a ", "x,y", 'say "hi"', "two\nlines", "\r", "a\r\nb", "back\\slash\\", "\t", '\\"', "null", "日本 😀", "y" * 100_000]
    df = spark.createDataFrame([(i, t, i / 3) for i, t in enumerate(texts)], "id long, title string, score double")
    files.write_csv(df.repartition(2), str(tmp_path / "feed"))
    # Made-up damage: too few fields, too many (also when the last is empty or others hold commas), and a number that is none.
    damaged = ['score,id,more,title', '1,20', '1,21,,t,', '1,22,,"a,""b\nc",""', 'bad,23,,"a,b"', '1,24,x,t,5,6']
    (tmp_path / "damaged.csv").write_text("\n".join(damaged))
    for path, good, long in [("feed", list(zip(range(99), texts)), set()), ("damaged.csv", [(20, None), (23, "a,b")], set(damaged[i] for i in (2, 3, 5)))]:
        rows = files.read_csv_records(spark, str(tmp_path / path), df.schema).collect()
        assert sorted((r["id"], r["title"]) for r in rows if r["skipped_record"] is None) == good
        assert {r["skipped_record"] for r in rows} - {None} == long
    with pytest.raises(ValueError, match="lacks the columns other, rest"):
        files.read_csv_records(spark, str(tmp_path / "feed"), StructType.fromDDL("id long, other string, rest int"))


def test_feeds_without_text_are_read_alike(spark, tmp_path):
    (tmp_path / "ratings.csv").write_text("book_id,user_id,rating\n1,2,3\n1\n1,2,3,\n,5,\n")
    rows = files.read_csv_records(spark, str(tmp_path / "ratings.csv"), SCHEMAS["ratings"]).collect()
    assert sorted(map(tuple, rows), key=str) == [(1, 2, 3, "1,2,3,"), (1, 2, 3, None), (1, None, None, None), (None, 5, None, None)]


def test_all_missing_feeds_are_named(spark, tmp_path):
    (tmp_path / "tags.csv").write_text("tag_id,tag_name\n")
    with pytest.raises(FileNotFoundError, match="books, ratings, book_tags, to_read"):
        feeds.import_csv_feeds(spark, str(tmp_path))


def test_csv_import_writes_tables_and_quarantine(spark, tmp_path):
    for name in RAW_FEEDS:
        columns = SCHEMAS[name].names
        (tmp_path / f"{name}.csv").write_text("\n".join([",".join(columns), ",".join("1" * len(columns)), ",".join("1" * 40)]))
    report = feeds.import_csv_feeds(spark, str(tmp_path), str(tmp_path / "out"))
    assert {tuple(r) for r in report.collect()} == {
        (name, 1, 1, 0, sum(t == "string" for _, t in spark.createDataFrame([], SCHEMAS[name]).dtypes)) for name in RAW_FEEDS}
    assert spark.read.schema(SCHEMAS["tags"]).parquet(str(tmp_path / "out/tags/record=loaded")).collect() == [(1, "1")]
    assert spark.read.parquet(str(tmp_path / "out/tags/record=skipped")).first()["skipped_record"] == ",".join("1" * 40)


def test_delivered_catalog_reads_numbers_exactly(spark, tmp_path):
    ids = {
        "9.78e+12": 9780000000000, " 9007199254740993 ": 2**53 + 1, "-9223372036854775808": -(2**63), "7.9999999999999999999": 7,
        "-1.5": -1, "+3.": 3, ".5": 0, "1e-3": 0, "9223372036854775807.9": 2**63 - 1, "9223372036854775808": None, "NaN": None,
        "Infinity": None, "": None, "12a": None, "1 2": None, "1d": None, "0x10": None, "1e400": None, None: None,
    }
    rows = [(text, None, "", " 4.5 ", "1e2", [None, "", "b", "a", "b"]) for text in ids] + [("5", " ", "A", "?", "1e99", None)]
    delivered = spark.createDataFrame(rows, "book_id string, title string, authors string, goodreads_average_rating string, rating_count string, tags array<string>")
    assert [r["book_id"] for r in clean(delivered).collect()] == [*ids.values(), 5]
    kept = {tuple(map(str, r)) for r in feeds.load_recommendation_catalog(delivered, str(tmp_path)).collect()}
    assert ("3", "Sans titre", "Inconnu", "4.5", "100", "0.0", "['b', 'a', 'b']") in kept and ("5", " ", "A", "0.0", "0", "0.0", "[]") in kept
    report = files.read_report(spark, f"{tmp_path}/report", "records").first().asDict()
    assert report == {"delivered": 20, "kept": 10, "dropped": 10}
