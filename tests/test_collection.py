"""Collection queries against their plain-SQL statements, and the snapshots that a removal leaves."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfspark.plans import collection as C
from shelfspark.sources.tables import Tables
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = [
    (C.books_with_category, C.BOOKS_WITH_CATEGORY_SQL),
    (C.category_circulation, C.CATEGORY_CIRCULATION_SQL),
    (C.purchase_plan, C.PURCHASE_PLAN_SQL),
    (C.remove_students, C.REMOVE_STUDENTS_SQL),
]


@pytest.mark.parametrize("data", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, data, query, sql):
    data_dir = request.getfixturevalue(data)
    assert_same_rows(query(spark, data_dir), duck_for(data_dir), sql)


def test_removed_loans_are_those_missing_from_the_snapshot(spark, sf_small, tmp_path):
    outcomes = C.remove_students(spark, sf_small, str(tmp_path))
    removed = outcomes.agg(F.sum("removed_loans")).first()[0]
    assert Tables(spark, sf_small).loans.count() - spark.read.parquet(f"{tmp_path}/loans").count() == removed
