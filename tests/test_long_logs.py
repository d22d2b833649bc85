"""Long rating logs are dealt over as many tasks as their length asks for, with the same results."""

from __future__ import annotations

import pytest

from shelfspark.operators import cleaning
from shelfspark.plans import analytics as A
from tests.compare import assert_same_rows
from tests.conftest import duck_for


def test_no_task_looks_for_repeats_in_a_large_part(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "RATINGS_PER_TASK", 100)
    rows = [(n % 40, n % 75, n % 7) for n in range(3000)] + [(None, 1, 3), (1, None, 3), (1, 1, None)]
    cleaned = cleaning.clean_ratings(spark.createDataFrame(rows, "book_id long, user_id long, rating int"))
    parts = cleaned.rdd.glom().map(len).collect()
    assert len(parts) == 31 and max(parts) < 200
    assert sorted(map(tuple, cleaned.collect())) == sorted({row for row in rows if None not in row and 1 <= row[2] <= 5})


CASES = [(A.top_raters, A.TOP_RATERS_SQL), (A.user_profiles, A.USER_PROFILES_SQL), (A.enrich_books, A.ENRICHED_BOOKS_SQL)]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_same_rows_from_a_long_log(spark, monkeypatch, sf_tiny, query, sql):
    monkeypatch.setattr(cleaning, "RATINGS_PER_TASK", 1000)
    assert_same_rows(query(spark, sf_tiny), duck_for(sf_tiny), sql)
