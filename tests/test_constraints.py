"""Every integrity rule, broken by made-up rows, and all violations of the given tables against plain SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from shelfspark import schemas
from shelfspark.operators.constraints import check_constraints
from shelfspark.plans.circulation import CHECK_CONSTRAINTS_SQL
from shelfspark.plans.circulation import check_constraints as check_tables
from tests.compare import assert_same_rows
from tests.conftest import duck_for


def _table(spark, schema, rows):
    return spark.createDataFrame([[row.get(name) for name in schema.names] for row in rows], schema)


def test_every_rule_is_reported(spark):
    day = dt.date(2026, 1, 1)
    loan = {"loan_id": 1, "student_id": 1, "book_id": 1, "borrow_date": day, "due_date": day}
    found = check_constraints(
        _table(spark, schemas.BOOK_CATALOG, [{"book_id": 1, "title": "A", "authors": "B"}, {"book_id": 2, "title": "A"}, {"book_id": 2, "authors": "B"}]),
        _table(spark, schemas.BOOK_ANALYTICS, [{"book_id": 1}, {"book_id": 3}, {"book_id": 3}]),
        _table(spark, schemas.INVENTORY, [{"book_id": 2}, {"book_id": 4}, {"book_id": 2}]),
        _table(spark, schemas.STUDENTS, [{"student_id": 1, "full_name": "A", "email": "a"}, {"student_id": 1, "full_name": "B", "email": "a"}, {"student_id": 2}]),
        _table(spark, schemas.LOANS, [loan, loan, {"loan_id": 2}, loan | {"loan_id": 3, "student_id": 9, "book_id": 8}]),
        _table(spark, schemas.RATINGS, [{"book_id": 1, "user_id": 2, "rating": r} for r in (1, 5, 0, 0, 6, None)] + [{"user_id": 2, "rating": 7}]),
    )
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("book_catalog", "primary_key", "book_id", "2", "2"), ("book_catalog", "not_null", "title", "2", None),
        ("book_catalog", "not_null", "authors", "2", None), ("book_analytics", "primary_key", "book_id", "3", "3"),
        *[("book_analytics", "foreign_key", "book_id", "3", "3")] * 2, ("inventory", "primary_key", "book_id", "2", "2"),
        ("inventory", "foreign_key", "book_id", "4", "4"), ("students", "primary_key", "student_id", "1", "1"),
        ("students", "unique", "email", "a", "a"), ("students", "not_null", "full_name", "2", None), ("students", "not_null", "email", "2", None),
        ("loans", "primary_key", "loan_id", "1", "1"), *[("loans", "not_null", c, "2", None) for c in ("student_id", "book_id", "borrow_date", "due_date")],
        ("loans", "foreign_key", "student_id", "3", "9"), ("loans", "foreign_key", "book_id", "3", "8"),
        *[("ratings", "rating_range", "rating", "1:2", bad) for bad in ("0", "0", "6", None)], ("ratings", "rating_range", "rating", None, "7"),
    ], key=str)


@pytest.mark.parametrize("data", ["sf_small", "odd_dir"])
def test_violations_equal_sql(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert_same_rows(check_tables(spark, data_dir), duck_for(data_dir), CHECK_CONSTRAINTS_SQL)
