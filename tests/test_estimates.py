"""Test that sketch-based estimates are within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from orderflow.crosscheck import compose
from orderflow.quality.queries import approx_column_profile
from orderflow.reports import queries
from orderflow.sources.schemas import SOURCES
from tests.support import row_multiset, by_key, run_duckdb_query


@pytest.fixture(params=["sample_folder", "awkward_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_count_is_close(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


def assert_quantiles_are_close(
    estimates: dict, sorted_values: list, error: float
) -> None:
    for quantile, estimate in estimates.items():
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        target_rank = quantile * len(sorted_values)
        tolerance = 1 + error * len(sorted_values)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )


def test_column_profile(spark, folder):
    profile = row_multiset(approx_column_profile(spark, folder))
    assert len(profile) == sum(len(schema) for schema in SOURCES.values())
    for table, column, row_count, null_count, estimate in profile:
        [exact] = run_duckdb_query(
            folder,
            f"SELECT count(*), count({column}), count(DISTINCT {column}) FROM {table}",
        ).fetchall()
        assert (row_count, row_count - null_count) == exact[:2]
        assert_count_is_close(estimate, exact[2])


def test_store_customers(spark, folder):
    query = """-- uses: order_model
        SELECT store_id, create_month, count(*), count(DISTINCT customer_id) FROM order_model
        WHERE current_status = 'completed' AND create_month IS NOT NULL AND customer_id IS NOT NULL
        GROUP BY store_id, ROLLUP (create_month)"""
    exact = {
        row[:3]: row[3] for row in run_duckdb_query(folder, compose(query)).fetchall()
    }
    estimated = {
        row[:3]: row[3]
        for row in row_multiset(queries.approx_store_customers(spark, folder))
    }
    assert estimated.keys() == exact.keys()
    for group_key, estimate in estimated.items():
        assert_count_is_close(estimate, exact[group_key])


def test_order_value_quantiles(spark, folder):
    query = """-- uses: order_totals
        SELECT store_id, list(net_revenue ORDER BY net_revenue) FROM order_totals
        WHERE current_status = 'completed' AND line_count > unpriced_lines GROUP BY ALL"""
    values_by_store = dict(run_duckdb_query(folder, compose(query)).fetchall())
    stats_by_store = by_key(
        queries.approx_order_value_quantiles(spark, folder),
        "store_id",
        "order_count",
        "p50",
        "p90",
        "p99",
    )
    assert stats_by_store.keys() == values_by_store.keys()
    for store_id, (count, *estimates) in stats_by_store.items():
        assert count == len(values_by_store[store_id])
        assert_quantiles_are_close(
            dict(zip((0.5, 0.9, 0.99), estimates)),
            values_by_store[store_id],
            error=0.002,
        )


def test_ingest_lag(spark, folder):
    query = """-- uses: readable_events
        SELECT date_trunc('month', ingested_at)::DATE,
            list_sort(list(date_diff('second', event_ts_parsed, date_trunc('second', ingested_at))))
        FROM readable_events WHERE event_ts_parsed IS NOT NULL GROUP BY ALL"""
    lags_by_month = dict(run_duckdb_query(folder, compose(query)).fetchall())
    result_df = queries.approx_ingest_lag(spark, folder)
    stats_by_month = by_key(
        result_df, "ingest_month", "event_count", "max_lag", "p50", "p95", "p99"
    )
    assert stats_by_month.keys() == lags_by_month.keys()
    for month, (count, max_lag, *estimates) in stats_by_month.items():
        assert (count, max_lag) == (len(lags_by_month[month]), lags_by_month[month][-1])
        assert_quantiles_are_close(
            dict(zip((0.5, 0.95, 0.99), estimates)), lags_by_month[month], error=0.001
        )
