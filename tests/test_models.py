"""Tests for model accuracy on held-out sales, data leakage and determinism."""

import random
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest

from tests import odd_tables
from tests.support import make_feed_row, product_row, collect_sorted_rows, write_tables
from tillhouse.models import forecast, queries, recommendations, repeat_purchase


def read_model_quality(spark, output_dir, model_name):
    return spark.read.parquet(f"{output_dir}/models/{model_name}/quality").first()


def test_forecast_covers_every_store_with_sales_history(spark, tmp_path):
    sale_dates = {1: date(2020, 12, 3), 2: date(2018, 5, 1), 3: date(2020, 12, 4)}
    feed = [make_feed_row(id_, id_, id_, day=day) for id_, day in sale_dates.items()]
    data_dir = write_tables(
        tmp_path,
        transaction_feed=[*feed, make_feed_row(9, 9, 1, 3, day=date(2020, 12, 31))],
        product_master=[product_row(id_, store_id=id_) for id_ in sale_dates],
    )
    result = collect_sorted_rows(queries.store_revenue_forecast(spark, data_dir))
    assert Counter(row[0] for row in result) == {1: 28, 2: 28}
    assert [row[:3] for row in result if row[2]] == [(1, date(2020, 12, 31), 30)]
    assert np.isfinite([row[3] for row in result]).all()


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir"])
def test_segments_have_low_within_cluster_variance(spark, request, tables):
    result = collect_sorted_rows(
        queries.customer_segments(spark, request.getfixturevalue(tables))
    )
    features = np.log1p(
        np.maximum(np.array([row[1:4] for row in result], dtype=float), 0)
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row[4] for row in result])
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.35 * (features**2).sum()


def test_segments_do_not_depend_on_partitioning(spark, scattered, odd_dir):
    first_df, second_df = (
        queries.customer_segments(session, odd_dir) for session in (spark, scattered)
    )
    assert collect_sorted_rows(first_df) == collect_sorted_rows(second_df)


def test_identical_customers_share_one_segment(spark, tmp_path):
    feed = [make_feed_row(id_, id_, 1, -1, customer_id=id_) for id_ in range(3)]
    data_dir = write_tables(
        tmp_path, transaction_feed=feed, product_master=[product_row(1)]
    )
    assert (
        collect_sorted_rows(queries.customer_segments(spark, data_dir), "segment")
        == [(0,)] * 3
    )


@pytest.mark.parametrize(
    ("query", "cutoff", "outcome"),
    [
        (queries.store_revenue_forecast, forecast.CUTOFF, ["actual_revenue"]),
        (queries.product_recommendations, recommendations.CUTOFF, []),
        (queries.repeat_purchase_model, repeat_purchase.CUTOFF, ["bought_again"]),
    ],
)
def test_predictions_do_not_depend_on_holdout_sales_or_partitioning(
    spark, scattered, tmp_path, query, cutoff, outcome
):
    tables = odd_tables.build()
    # Deduplicate by order line first, so a duplicate cannot replace a row dropped by the cutoff.
    feed = {
        (row[2], row[4]): row for row in tables.pop("transaction_feed") if row[3]
    }.values()
    history = [row for row in feed if row[3] < cutoff]
    assert len(history) < len(feed)
    with_holdout_df = query(
        spark, write_tables(tmp_path / "all", transaction_feed=feed, **tables)
    )
    without_holdout_df = query(
        scattered, write_tables(tmp_path / "past", transaction_feed=history, **tables)
    )
    assert collect_sorted_rows(with_holdout_df.drop(*outcome)) == collect_sorted_rows(
        without_holdout_df.drop(*outcome)
    )


def test_flags_injected_anomalies_but_not_weekend_seasonality(spark, tmp_path):
    rng = random.Random(3)
    spike_day, no_sales_day, refund_day, dip_day = (
        date(2019, month, 14) for month in (2, 5, 8, 12)
    )
    anomaly_factors = {spike_day: 5, refund_day: -0.1, dip_day: 0.15}
    feed = []
    for day_offset in range(730):
        day = date(2018, 1, 1) + timedelta(days=day_offset)
        num_orders = (
            8 * (3 if day.weekday() >= 5 else 1) * (2 if day.month == 12 else 1)
        )
        for _ in range(0 if day == no_sales_day else num_orders):
            quantity = round(
                20
                * 2 ** (day_offset / 365)
                * rng.uniform(0.8, 1.2)
                * anomaly_factors.get(day, 1)
            )
            feed.append(make_feed_row(len(feed), len(feed), 1, quantity, day=day))
    # Sparse series: product 2 sells on only ten days, product 3 on one day at a price of zero.
    for month, quantity in enumerate([1, 60, 2, 1, 3, 1, 2, 2, 1, 1], 1):
        feed.append(
            make_feed_row(-month, -month, 2, quantity, day=date(2019, month, 14))
        )
    feed.append(make_feed_row(-20, -20, 3))
    products = [product_row(1), product_row(2), product_row(3, "0.00")]
    data_dir = write_tables(tmp_path, transaction_feed=feed, product_master=products)

    anomalies_df = queries.learned_revenue_anomalies(spark, data_dir)

    assert collect_sorted_rows(
        anomalies_df, "product_id", "order_date", "direction"
    ) == [
        (1, spike_day, "high"),
        *((1, day, "low") for day in (no_sales_day, refund_day, dip_day)),
        (2, spike_day, "high"),
    ]
    all_days_df = queries.learned_revenue_anomalies(spark, data_dir, threshold=0.0)
    assert collect_sorted_rows(all_days_df.groupBy("product_id").count()) == [
        (1, 730),
        (2, 274),
        (3, 1),
    ]
