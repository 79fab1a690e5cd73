"""Tests for ML model accuracy on held-out data and behaviour on small edge-case inputs."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.builders import make_arrival_body, time_at, order, sorted_rows
from tests.comparison import run_sql
from yardledger.models import ORDERS, PRODUCTS
from yardledger.plans import learning, sql
from yardledger.plans.catalog import all_queries
from yardledger.schemas import ARRIVAL_REQUESTS, SALE_ORDER, SALE_ORDER_LINE

EARLY = datetime(2024, 5, 12, 23, 59)
LATE = datetime(2024, 5, 13)
MODEL_QUERIES = [
    query for query in all_queries().values() if query.__module__ == learning.__name__
]


@pytest.fixture
def truth(large_tables):
    return lambda statement: run_sql(
        large_tables, sql.with_decoded_inputs(statement)
    ).to_pandas()


@pytest.fixture
def fitted(spark, large_tables):
    return lambda query: query(spark, large_tables).toArrow().to_pandas()


def land_purchases(landing, purchases):
    """Write a confirmed single-line order for each ``(customer, product, quantity, date)``."""
    numbered_purchases = list(enumerate(purchases, landing.orders.count() + 1))
    headers = [
        {"source_id": n, "partner_id": p[0], "date_order": p[3]}
        for n, p in numbered_purchases
    ]
    landing.land(SALE_ORDER, [header | {"state": "sale"} for header in headers])
    lines = [
        {"order_id": n, "product_id": p[1], "qty": p[2]} for n, p in numbered_purchases
    ]
    landing.land(SALE_ORDER_LINE, lines)


@pytest.mark.parametrize("query", MODEL_QUERIES)
def test_empty_input_returns_no_rows(spark, landing, query):
    assert query(spark, landing.folder).collect() == []


def test_demand_forecast_beats_last_week_and_zero_baselines(fitted, truth):
    result = fitted(learning.forecast_product_demand)
    last_week = truth("""
        SELECT product_id, sum(qty) AS qty FROM headed_lines
        WHERE qty > 0 AND date_trunc('week', date_order) = '2024-05-06' GROUP BY ALL""")
    naive_forecast = result.merge(last_week, "left").qty.fillna(0)
    errors = result.actual_qty - result.forecast_qty
    assert errors.abs().sum() < 0.9 * (result.actual_qty - naive_forecast).abs().sum()
    assert (errors**2).sum() < 0.5 * (result.actual_qty**2).sum()


def test_demand_forecast_ignores_returns_and_holdout_orders(spark, landing):
    weekly_purchases = [
        (1, 7, 5.0, EARLY - timedelta(weeks=week)) for week in range(30)
    ]
    edge_cases = [
        (0, 8, 9.0, datetime(1999, 1, 1)),
        (1, 7, -50.0, EARLY),
        (1, 0, 3.0, EARLY),
    ]
    land_purchases(
        landing,
        [*weekly_purchases, *edge_cases, (1, 7, 900.0, LATE), (1, 9, 1.0, LATE)],
    )
    result = sorted_rows(learning.forecast_product_demand(spark, landing.folder))
    assert result[0] == (7, LATE.date(), 900.0, 5.0)
    assert [(row[0], *row[2:]) for row in result[1:]] == [(7, 0, 5)] * 3 + [
        (8, 0, 0)
    ] * 4


def test_18_week_old_sale_affects_demand_forecast(spark, landing):
    recent_purchases = [(1, product, 5.0, EARLY) for product in (7, 8)]
    old_purchases = [
        (1, product, qty, LATE - timedelta(weeks=18))
        for product, qty in ((7, 1.0), (8, 90.0))
    ]
    land_purchases(landing, [*recent_purchases, *old_purchases])
    result = learning.forecast_product_demand(spark, landing.folder)
    forecasts = dict(sorted_rows(result, "product_id", "forecast_qty"))
    assert forecasts[8] > forecasts[7] + 1


def test_18_week_old_arrival_affects_traffic_forecast(spark, landing):
    monday = datetime(2024, 6, 3)
    arrivals = [(1, "LPG"), (1, "CO2"), (18, "CO2")]
    history = [
        (monday - timedelta(weeks=age), make_arrival_body(gas_type=gas))
        for age, gas in arrivals
    ]
    landing.land_requests(ARRIVAL_REQUESTS, *history)
    result = learning.forecast_daily_arrivals(spark, landing.folder)
    mondays_df = result.where("weekday(arrival_day) = 0")
    forecasts = dict(sorted_rows(mondays_df, "gas_type", "forecast_count"))
    assert 1.1 * forecasts["LPG"] < forecasts["CO2"] < 1.2 * forecasts["LPG"]


def test_traffic_forecast_beats_recent_mean_baseline(fitted, truth):
    baseline = truth("""
        SELECT gas_type, count(*) / 28 AS flat FROM arrivals
        WHERE arrival_time::DATE BETWEEN '2024-05-06' AND '2024-06-02' GROUP BY ALL""")
    result = (
        fitted(learning.forecast_daily_arrivals)
        .merge(baseline, "left")
        .fillna({"flat": 0})
    )
    error = (result.actual_count - result.forecast_count).abs().sum()
    assert error < 0.8 * (result.actual_count - result.flat).abs().sum()


def test_traffic_forecast_learns_weekly_seasonality_and_ignores_holdout_arrivals(
    spark, landing
):
    monday = datetime(2024, 6, 3)
    history = [
        (monday - timedelta(weeks=week), make_arrival_body()) for week in range(1, 21)
    ] * 50
    holdout = [
        (monday, make_arrival_body()),
        (monday, make_arrival_body(gas_type="new")),
        (time_at(), None),
    ]
    landing.land_requests(ARRIVAL_REQUESTS, *history, *holdout)
    result = sorted_rows(learning.forecast_daily_arrivals(spark, landing.folder))
    assert len(result) == 28
    assert result[0] == ("LPG", date(2024, 6, 3), 1, pytest.approx(50, abs=1))
    assert result[1] == ("LPG", date(2024, 6, 4), 0, pytest.approx(0, abs=1))


def test_cancellation_scores_rank_cancelled_orders_higher(fitted):
    result = fitted(learning.predict_order_cancellation)
    n_positive = result.cancelled.sum()
    n_negative = (~result.cancelled).sum()
    rank_sum = result.probability.rank()[result.cancelled].sum()
    assert (rank_sum - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    ) > 0.7


def test_cancellation_scores_use_customer_without_label_leakage(spark, landing):
    history = [
        order(n, partner_id=[n % 2 + 1], state="cancel" if n % 2 or n == 0 else "sale")
        for n in range(80)
    ]
    cases = [
        ([1], "cancel"),
        ([1], "sale"),
        (False, "sale"),
        ([9], "sale"),
        ([2], "sale"),
    ]
    holdout = [
        order(
            100 + n,
            partner_id=partner,
            state=state,
            date_order=str(LATE),
            amount_total=-1e300,
        )
        for n, (partner, state) in enumerate(cases)
    ]
    landing.land_records(ORDERS, *history, *holdout, None)
    scores = [
        row[2]
        for row in sorted_rows(
            learning.predict_order_cancellation(spark, landing.folder)
        )
    ]
    assert 0 <= scores[0] == scores[1] < scores[2] == scores[3] < scores[4] <= 1


def test_orders_are_scored_without_cancellations_in_training_data(spark, landing):
    landing.land_records(ORDERS, order(1), order(2), order(3, date_order=str(LATE)))
    assert sorted_rows(learning.predict_order_cancellation(spark, landing.folder)) == [
        (3, False, 0.25)
    ]


def test_turnaround_prediction_beats_median_baseline(fitted, truth):
    result = fitted(learning.predict_turnaround)
    train = truth(
        "SELECT turnaround_seconds FROM visits WHERE arrival_time < '2024-05-13'"
    )
    baseline_mae = (
        (result.actual_seconds - train.turnaround_seconds.median()).abs().mean()
    )
    assert (
        result.actual_seconds - result.predicted_seconds
    ).abs().mean() < 0.6 * baseline_mae


def test_turnaround_for_unseen_gas_type_falls_back_to_global_median(spark, landing):
    visits = [(EARLY, "LPG", 600)] * 60 + [(EARLY, "LNG", 6000)] * 50
    visits += [(LATE, " lng", 1), (LATE, "unseen", 14_400)]
    order_visits = [(n, f"SO{n}", *visit) for n, visit in enumerate(visits)]
    requests = [
        (time, make_arrival_body(name, gas_type=gas))
        for _, name, time, gas, _ in order_visits
    ]
    landing.land_requests(
        ARRIVAL_REQUESTS, *requests, (LATE, make_arrival_body("unfinished"))
    )
    landing.land_station_rows(
        *[
            (n, time + timedelta(seconds=duration), name, "S3a")
            for n, name, time, _, duration in order_visits
        ]
    )
    result = learning.predict_turnaround(spark, landing.folder)
    predictions = dict(sorted_rows(result, "gas_type", "predicted_seconds"))
    assert predictions == {
        " lng": pytest.approx(6000, rel=0.1),
        "unseen": pytest.approx(600),
    }


def test_estimated_costs_are_close_to_known_costs(fitted):
    result = fitted(learning.estimate_missing_costs)
    assert (result.estimated_cost > 0).all()
    assert (result.estimated_cost / result.known_cost - 1).abs().median() < 0.15


def test_missing_costs_are_imputed_from_other_products(spark, landing):
    def get_estimates():
        return sorted_rows(learning.estimate_missing_costs(spark, landing.folder))

    prices = [
        (1, 10.0),
        (2, 400.0),
        (3, 30.0),
        (3, 30.0),
        (3, 300.0),
        (4, 0.0),
        (0, 5.0),
    ]
    landing.land(
        SALE_ORDER_LINE, [{"product_id": k, "price_unit": p} for k, p in prices]
    )
    assert get_estimates() == [(product_id, None, None) for product_id in (1, 2, 3)]
    costs = {1: 5, 2: 200, 3: False}
    landing.land_records(
        PRODUCTS, *[{"id": k, "standard_price": costs[k]} for k in costs]
    )
    assert get_estimates()[2] == (3, None, pytest.approx(15))


def test_recommendations_beat_popularity_baseline(fitted, truth):
    purchases = truth("""
        SELECT DISTINCT partner_id, product_id, date_order < '2024-05-13' AS early FROM headed_lines
        WHERE qty > 0 AND partner_id != 0 AND product_id != 0""")
    train = purchases[purchases.early]
    holdout = purchases[~purchases.early]
    popular_products = (
        train.groupby("product_id")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    baseline = pd.DataFrame(
        {"partner_id": customer, "product_id": product}
        for customer, purchased in train.groupby("partner_id").product_id
        for product in popular_products.difference(purchased, sort=False)[:5]
    )
    result = fitted(learning.recommend_products).sort_values(["partner_id", "position"])
    assert result.position.tolist() == [1, 2, 3, 4, 5] * train.partner_id.nunique()
    assert result.merge(train).empty
    assert result.groupby("partner_id").score.is_monotonic_decreasing.all()
    assert len(result.merge(holdout)) > 1.3 * len(baseline.merge(holdout))


def test_recommendations_use_purchase_history_and_backfill_from_catalogue(
    spark, landing
):
    baskets = {n: [1, 2, 3] for n in range(2, 6)} | {
        n: [11, 12, 13] for n in range(6, 14)
    }
    baskets |= {1: [1, 2], 14: [1, 2, 3, 11, 12, 13, *range(20, 60)], 15: [99], 0: [77]}
    purchases = [
        (customer, item, 1.0, EARLY)
        for customer in baskets
        for item in baskets[customer]
    ]
    land_purchases(landing, [*purchases, (1, 88, 1.0, LATE), (2, 66, -1.0, EARLY)])
    result = learning.recommend_products(spark, landing.folder)
    recommendations = sorted_rows(result, "partner_id", "position", "product_id")
    assert recommendations[0] == (1, 1, 3)
    assert [row for row in recommendations if row[0] == 14] == [(14, 1, 99)]
    assert [row[2] for row in recommendations if row[0] == 15] == [11, 12, 13, 1, 2]


def test_segmentation_converges_to_compact_clusters(fitted):
    result = fitted(learning.segment_customers)
    log_features = np.log(
        result[["recency_days", "order_count", "spend"]].clip(lower=0) + [1, 0, 1]
    )
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(result.segment).mean()
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == result.segment).mean() > 0.97
    assert (
        squared_distances[result.index, result.segment].sum()
        < 0.4 * (points**2).sum().sum()
    )


def test_customers_with_identical_features_share_segment(spark, landing):
    land_purchases(landing, [(1, 1, 1.0, LATE), (2, 1, 1.0, LATE), (0, 1, 1.0, LATE)])
    assert sorted_rows(
        learning.segment_customers(spark, landing.folder), "segment"
    ) == [(0,), (0,)]
    land_purchases(landing, [(3, 1, 1.0, EARLY)] * 2)
    customer_1, customer_2, customer_3 = sorted_rows(
        learning.segment_customers(spark, landing.folder)
    )
    assert customer_3[:4] == (3, 1, 2, 0.0)
    assert customer_1[4] == customer_2[4] != customer_3[4]


def test_flags_only_arrivals_that_deviate_from_consistent_history(spark, landing):
    regular = [
        (time_at(days=day, hours=9), make_arrival_body(license_plate="AB 1"))
        for day in range(40)
    ]
    irregular = [
        (time_at(hours=5 * n), make_arrival_body(rfid_tag="T2", gas_type=f"gas {n}"))
        for n in range(40)
    ]
    anomaly = (
        time_at(days=50, hours=22),
        make_arrival_body(gas_type="LNG", license_plate="ZZ 9"),
    )
    new_tag_arrival = (time_at(), make_arrival_body(rfid_tag=42))
    landing.land_requests(
        ARRIVAL_REQUESTS,
        anomaly,
        new_tag_arrival,
        *regular,
        *irregular,
        (time_at(), "[]"),
    )
    result = learning.flag_unusual_arrivals(spark, landing.folder)
    scored_rows = sorted_rows(result, "event_id", "score", "unusual")
    assert scored_rows[:2] == [
        (1, pytest.approx(3 * np.log(41)), True),
        (2, 0.0, False),
    ]
    assert [row[2] for row in scored_rows[2:]] == [False] * 80
