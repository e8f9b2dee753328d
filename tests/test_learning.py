"""Test the ML models for accuracy on held-out data and for data leakage."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, when

from orderflow.crosscheck import compose
from orderflow.learning import queries
from orderflow.learning.categories import suggest_categories
from orderflow.learning.forecast import forecast_revenue
from orderflow.learning.reversals import reversal_risk
from orderflow.operators.catalog import deduplicate_products
from orderflow.operators.lines import priced_lines
from orderflow.operators.orders import current_orders
from orderflow.sources.raw import RawTables
from tests.support import (
    JUNE,
    MAY,
    Event,
    Product,
    row_multiset,
    by_key,
    run_duckdb_query,
    make_dataframe,
    raw_tables,
)


def test_most_category_suggestions_match_held_out_labels(spark, sample_folder):
    suggestions = queries.suggest_categories(spark, sample_folder).toArrow().to_pandas()
    labelled = suggestions[suggestions.is_labelled]
    assert suggestions.product_id.is_unique and set(
        suggestions.suggested_category
    ) <= set(labelled.category)
    assert (labelled.category == labelled.suggested_category).mean() >= 0.75


def test_category_suggestions_have_no_label_leakage(spark):
    products = [
        Product(f"T{i}", "Teas", product_name=f"Brand{i} Chai") for i in range(20)
    ]
    products += [
        Product(f"B{i}", "Balms", product_name=f"Brand{i} Rub") for i in range(10)
    ]
    products += [
        Product("loner", "Oddities", product_name="Unheard-of thing"),
        Product("nameless", None, True, None),
    ]
    products += [
        Product("misfiled", "Teas", product_name="Wild RUB"),
        Product("open", "Uncategorized", True, "rub"),
    ]
    catalog = deduplicate_products(make_dataframe(spark, "products", products))
    suggestions = by_key(
        suggest_categories(catalog), "product_id", "suggested_category"
    )
    assert [
        suggestions[product_id]
        for product_id in ("loner", "nameless", "misfiled", "open")
    ] == ["Teas", "Teas", "Balms", "Balms"]


def test_reversal_risk_ranks_held_out_orders_without_label_leakage(
    spark, sample_folder
):
    scored = queries.order_reversal_risk(spark, sample_folder).toArrow().to_pandas()
    n_positive = scored.is_reversed.sum()
    n_negative = (~scored.is_reversed).sum()
    roc_auc = (
        scored.risk.rank()[scored.is_reversed].mean() - (n_positive + 1) / 2
    ) / n_negative
    assert roc_auc >= 0.65
    assert scored.risk.mean() == pytest.approx(scored.is_reversed.mean(), abs=0.04)

    raw = RawTables.read(spark, sample_folder)
    is_scored = (col("create_month") >= MAY) & (col("current_status") == "completed")
    status = when(is_scored, "voided").otherwise(col("current_status"))
    relabelled_orders = current_orders(raw.order_events).withColumn(
        "current_status", status
    )
    rescored = reversal_risk(relabelled_orders, priced_lines(raw.order_items), MAY)
    assert by_key(rescored, "order_id", "risk") == dict(
        zip(scored.order_id, scored.risk)
    )


def test_reversal_risk_scores_order_without_history(spark):
    raw = raw_tables(
        spark,
        [Event(store_id=None, customer_id=None), Event("O2", order_status="pending")],
    )
    scored = reversal_risk(
        current_orders(raw.order_events), priced_lines(raw.order_items), MAY
    )
    assert row_multiset(scored) == row_multiset([("O1", False, 0.5)])


def test_forecast_beats_seasonal_naive_baseline(spark, sample_folder):
    sql = """-- uses: fct_order_revenue
        SELECT (store_id, create_ts::DATE), ifnull(sum(net_revenue), 0) FROM fct_order_revenue
        WHERE current_status = 'completed' GROUP BY ALL"""
    revenue = Counter(dict(run_duckdb_query(sample_folder, compose(sql)).fetchall()))
    forecast_rows = list(
        row_multiset(queries.store_revenue_forecast(spark, sample_folder))
    )
    [(n_stores,)] = run_duckdb_query(
        sample_folder, "SELECT count(*) FROM stores"
    ).fetchall()
    assert len(forecast_rows) == 14 * n_stores and all(
        actual == revenue[store, day] for store, day, actual, _ in forecast_rows
    )

    def seasonal_naive(store, day):
        return revenue[store, JUNE + timedelta((day - JUNE).days % 7 - 7)]

    total_abs_error = sum(
        abs(float(actual) - forecast) for _, _, actual, forecast in forecast_rows
    )
    assert total_abs_error <= sum(
        abs(actual - seasonal_naive(store, day))
        for store, day, actual, _ in forecast_rows
    )
    assert sum(row[3] for row in forecast_rows) == pytest.approx(
        float(sum(row[2] for row in forecast_rows)), rel=0.3
    )


def test_forecast_learns_weekly_seasonality_and_ignores_outlier_and_future_data(spark):
    def typical_revenue(day: date) -> int:
        return 300 if day.weekday() == 5 else 100

    dates = [JUNE + timedelta(offset) for offset in range(-152, 14)]
    revenue_overrides = {MAY: 1_000_000} | dict.fromkeys(dates[152:], 77_777)
    rows = [
        ("open", day, 5, revenue_overrides.get(day, typical_revenue(day)))
        for day in dates
    ]
    rows += [("closed", day, 0, 500 * (day >= JUNE)) for day in dates]
    daily_sales = spark.createDataFrame(
        rows, "store_id string, sales_date date, order_count long, net_revenue long"
    )
    for store, day, _, forecast in row_multiset(forecast_revenue(daily_sales, JUNE)):
        assert forecast == (
            pytest.approx(typical_revenue(day), rel=0.15) if store == "open" else 0
        )
