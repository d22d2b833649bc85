"""Catalog and circulation queries against their plain-SQL statements."""

from __future__ import annotations

import pytest

from shelfspark.plans import catalog as C
from shelfspark.plans import circulation as L
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = [
    (C.normalize_catalog_feed, C.NORMALIZE_CATALOG_FEED_SQL),
    (C.top_tag_names, C.TOP_TAG_NAMES_SQL),
    (C.global_popularity_tiers, C.GLOBAL_POPULARITY_TIERS_SQL),
    (C.book_view, C.BOOK_VIEW_SQL),
    (C.search_books, C.SEARCH_BOOKS_SQL),
    (C.page_books, C.PAGE_BOOKS_SQL),
    (C.lookup_books, C.LOOKUP_BOOKS_SQL),
    (C.build_hybrid_dataset, C.HYBRID_DATASET_SQL),
    (C.hybrid_summary, C.HYBRID_SUMMARY_SQL),
    (C.stock_alerts, C.STOCK_ALERTS_SQL),
    (C.lowest_stock, C.LOWEST_STOCK_SQL),
    (C.top_popular_books, C.TOP_POPULAR_BOOKS_SQL),
    (C.top_borrowed_books, C.TOP_BORROWED_BOOKS_SQL),
    (L.loan_stats, L.LOAN_STATS_SQL),
    (L.refresh_local_analytics, L.REFRESH_LOCAL_ANALYTICS_SQL),
    (L.recompute_availability, L.RECOMPUTE_AVAILABILITY_SQL),
    (L.mark_overdue_loans, L.MARK_OVERDUE_LOANS_SQL),
    (L.overdue_loans, L.OVERDUE_LOANS_SQL),
    (L.loan_details, L.LOAN_DETAILS_SQL),
    (L.recent_loans, L.RECENT_LOANS_SQL),
    (L.student_loan_counts, L.STUDENT_LOAN_COUNTS_SQL),
    (L.loan_status_breakdown, L.LOAN_STATUS_BREAKDOWN_SQL),
    (L.librarian_kpis, L.LIBRARIAN_KPIS_SQL),
    (L.library_summary, L.LIBRARY_SUMMARY_SQL),
    (L.table_counts, L.TABLE_COUNTS_SQL),
]


@pytest.mark.parametrize("data", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, data, query, sql):
    data_dir = request.getfixturevalue(data)
    assert_same_rows(query(spark, data_dir), duck_for(data_dir), sql)


def test_librarian_counters_read_each_table_once(spark, sf_tiny):
    plan = L.librarian_kpis(spark, sf_tiny)._jdf.queryExecution().optimizedPlan().collectLeaves().size()
    assert plan == 4
