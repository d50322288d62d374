"""Evaluate each model against a simple baseline on held-out data."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from smeltery.cli import available_queries
from smeltery.plans.models.categories import predict_categories
from smeltery.plans.models.forecast import forecast_daily_revenue
from smeltery.plans.models.recommendations import SMOOTHING, recommend
from smeltery.plans.models.repeat_purchase import score_buyers
from smeltery.plans.reports.customers import purchases
from smeltery.plans.silver.layer import open_silver
from smeltery.sql_specs import sql_spec
from tests.comparison import assert_same_rows, run_sql, started_together, tuples

# Accuracy is not meaningful below this sample size. Output rows and their exact columns are checked at any size.
MIN_EXAMPLES = 1000


@pytest.fixture(scope="module", params=["large_shop", "odd_shop", "empty_shop"])
def shop(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, shop):
    with started_together(request, available_queries(), spark, shop) as futures:
        yield futures


def select(shop: str, statement: str, spec_name: str):
    return run_sql(f"WITH source AS ({sql_spec(spec_name)}) {statement}", shop)


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


@pytest.mark.parametrize("name", ["forecast_category_revenue"])
def test_forecast_error_is_within_tolerance_of_weekday_mean_baseline(
    name, results, shop
):
    daily_rows = run_sql(sql_spec("daily_category_revenue"), shop).to_pylist()
    revenue = Counter(
        {
            (row["category_name"], row["order_date"]): row["revenue"]
            for row in daily_rows
        }
    )
    start = date(2026, 1, 11)
    categories = {
        category for category, day in revenue if category is not None and day < start
    }
    rows = {
        (row["category_name"], row["order_date"]): row
        for row in results[name].result().to_pylist()
    }
    assert rows.keys() == {
        (category, start + timedelta(days=step))
        for category in categories
        for step in range(14)
    }

    model_error = baseline_error = 0
    for (category, day), row in rows.items():
        assert row["actual_revenue"] == revenue[category, day]
        assert 0 <= row["forecast_revenue"] < float("inf")
        same_weekdays = [
            start + timedelta(days=(day - start).days % 7, weeks=-lag)
            for lag in range(1, 5)
        ]
        baseline_error += abs(
            row["actual_revenue"]
            - Decimal(sum(revenue[category, d] for d in same_weekdays)) / 4
        )
        model_error += abs(row["actual_revenue"] - Decimal(row["forecast_revenue"]))
    if len(daily_rows) >= MIN_EXAMPLES / 2:
        assert model_error <= Decimal("1.1") * baseline_error


@pytest.mark.parametrize("name", ["predict_product_category"])
def test_category_accuracy_meets_per_brand_majority_baseline(name, results, shop):
    valid_codes = set(
        run_sql(sql_spec("silver_categories"), shop)["category_code"]
        .drop_null()
        .to_pylist()
    )
    products = select(
        shop, "FROM source WHERE product_id IS NOT NULL", "silver_products"
    ).to_pylist()
    labelled = [
        product for product in products if product["category_code"] in valid_codes
    ]
    predictions = {row["product_id"]: row for row in results[name].result().to_pylist()}
    assert predictions.keys() == {product["product_id"] for product in products}
    assert all(row["predicted_code"] in valid_codes for row in predictions.values())

    counts_by_brand = defaultdict(Counter)
    for product in labelled:
        assert (
            predictions[product["product_id"]]["known_code"] == product["category_code"]
        )
        counts_by_brand[product["brand_code"]][product["category_code"]] += 1
    if len(labelled) >= MIN_EXAMPLES:
        num_correct = sum(
            row["known_code"] == row["predicted_code"] for row in predictions.values()
        )
        assert num_correct >= sum(
            max(counts.values()) for counts in counts_by_brand.values()
        )


@pytest.mark.parametrize("name", ["repeat_purchase_model"])
def test_repeat_purchase_auc_is_within_tolerance_of_order_count_baseline(
    name, results, shop
):
    expected_sql = """
        SELECT customer_id, count(DISTINCT order_id) FILTER (order_date < '2026-01-04') AS past_orders,
            bool_or(order_date BETWEEN '2026-01-04' AND '2026-01-31') AS bought_again
        FROM source GROUP BY 1 HAVING past_orders > 0
    """
    assert_same_rows(
        results[name].result().drop_columns("score"),
        select(shop, expected_sql, "purchases"),
    )
    buyers = results[name].result().to_pandas()
    assert buyers.score.between(0, 1).all()
    if len(buyers) >= MIN_EXAMPLES:
        baseline_auc = area_under_roc(buyers.past_orders, buyers.bought_again)
        assert area_under_roc(buyers.score, buyers.bought_again) >= baseline_auc - 0.005


@pytest.mark.parametrize("name", ["customer_segments"])
def test_segments_are_compact_and_assign_buyers_to_nearest_centroid(
    name, results, shop
):
    expected_sql = """
        SELECT customer_id, max(max(order_date)) OVER () - max(order_date) AS recency_days,
            count(DISTINCT order_id) AS orders, sum(line_total) AS revenue
        FROM source GROUP BY 1
    """
    assert_same_rows(
        results[name].result().drop_columns("segment_no"),
        select(shop, expected_sql, "purchases"),
    )
    buyers = results[name].result().to_pandas()
    assert buyers.segment_no.between(1, 5).all()
    if len(buyers) >= MIN_EXAMPLES:
        features = np.log1p(
            buyers[["recency_days", "orders", "revenue"]].astype(float).clip(lower=0)
        )
        features = (features - features.mean()) / features.std()
        centroids = features.groupby(buyers.segment_no).mean()
        distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
            axis=2
        )
        assert len(centroids) == 5 and centroids.revenue.is_monotonic_decreasing
        assert (distances.argmin(axis=1) + 1 == buyers.segment_no).mean() >= 0.95
        assert (
            distances[buyers.index, buyers.segment_no - 1].sum()
            <= (features.to_numpy() ** 2).sum() / 2
        )


@pytest.mark.parametrize("name", ["taxi_fare_model"])
def test_fare_model_outperforms_linear_regression_on_distance(name, results, shop):
    valid_trips_sql = """
        SELECT * EXCLUDE (dropoff_time) FROM taxi_trips
        WHERE isfinite(trip_distance) AND trip_distance > 0 AND isfinite(fare_amount) AND fare_amount > 0
    """
    holdout = run_sql(f"{valid_trips_sql} AND pickup_time >= '2026-01-18'", shop)
    assert_same_rows(results[name].result().drop_columns("predicted_fare"), holdout)
    trips = results[name].result().to_pandas()
    assert np.isfinite(trips.predicted_fare).all()
    train = run_sql(
        f"{valid_trips_sql} AND pickup_time < '2026-01-18'", shop
    ).to_pandas()
    if len(train) >= MIN_EXAMPLES:
        baseline = np.polyval(
            np.polyfit(train.trip_distance, train.fare_amount, 1), trips.trip_distance
        )
        assert (trips.fare_amount - trips.predicted_fare).abs().mean() < (
            trips.fare_amount - baseline
        ).abs().mean()


@pytest.mark.parametrize("name", ["recommend_products"])
def test_recommends_only_unpurchased_catalog_products(name, results, shop):
    catalog = set(
        run_sql("SELECT product_id FROM raw_products", shop)["product_id"]
        .drop_null()
        .to_pylist()
    )
    purchased = defaultdict(set)
    recommended = defaultdict(list)
    for line in (
        select(shop, "SELECT customer_id, product_id FROM source", "current_lines")
        .drop_null()
        .to_pylist()
    ):
        purchased[line["customer_id"]].add(line["product_id"])
    for row in results[name].result().sort_by("product_rank").to_pylist():
        recommended[row["customer_id"]].append(
            (row["product_rank"], row["product_id"], row["score"])
        )

    assert recommended.keys() == {
        customer for customer, products in purchased.items() if products & catalog
    }
    for customer, recommendations in recommended.items():
        ranks, products, scores = map(list, zip(*recommendations, strict=True))
        assert ranks == [1, 2, 3, 4, 5][: len(recommendations)] and scores == sorted(
            scores, reverse=True
        )
        assert catalog.issuperset(products) and purchased[customer].isdisjoint(products)


def test_recommendations_outperform_popularity_baseline_on_holdout(spark, medium_shop):
    silver = open_silver(spark, medium_shop)
    lines = run_sql(sql_spec("purchases"), medium_shop).to_pandas()
    history_df = purchases(silver, "order_id", "product_id").where(
        "order_date < '2026-01-04'"
    )
    recommended = (
        recommend(history_df, silver.assortment().products, per_customer=5)
        .toArrow()
        .to_pandas()
    )

    join_keys = ["customer_id", "product_id"]
    is_train = lines.order_date < date(2026, 1, 4)
    train = lines[is_train]
    holdout = lines[~is_train][join_keys].drop_duplicates()
    ranking = (
        train.groupby("product_id")
        .order_id.nunique()
        .sort_values(ascending=False)
        .index
    )
    baseline = train.groupby("customer_id").product_id.agg(
        lambda bought: list(ranking[~ranking.isin(bought)][:5])
    )
    assert len(recommended.merge(holdout)) > len(
        baseline.explode().reset_index().merge(holdout)
    )


def test_recommendations_match_brute_force_top_k(frame, monkeypatch):
    monkeypatch.setattr("smeltery.plans.models.recommendations.PLACES_PER_ROW", 4)
    rng = random.Random(12)
    category = {f"P{i}": rng.choice(["a", "b", "c", None]) for i in range(60)}
    buyers = rng.choices(range(30), weights=[15, *[1] * 29], k=250)
    sales = [
        (order_id, f"C{buyer}", f"P{int(60 * rng.random() ** 2)}")
        for order_id, buyer in enumerate(buyers)
    ]
    orders = Counter(product for *_, product in sales)
    category_orders = Counter(category[product] for *_, product in sales)

    def compute_top_scores(customer: str) -> list[float]:
        purchased = {product for _, buyer, product in sales if buyer == customer}
        affinity = Counter(category[product] for product in purchased)
        scores = (
            (
                affinity[category[item]] / category_orders[category[item]]
                + SMOOTHING / len(sales)
            )
            * orders[item]
            for item in orders.keys() - purchased
        )
        return [
            score / (len(purchased) + SMOOTHING)
            for score in sorted(scores, reverse=True)[:3]
        ]

    lines_df = frame(sales, "order_id int, customer_id string, product_id string")
    recommended_df = recommend(
        lines_df,
        frame(list(category.items()), "product_id string, category_code string"),
        3,
    )
    expected = [
        score
        for customer in sorted({sale[1] for sale in sales})
        for score in compute_top_scores(customer)
    ]
    assert [score for *_, score in tuples(recommended_df)] == pytest.approx(expected)


def test_forecast_reproduces_weekly_seasonality_and_ignores_future_data(frame):
    start = date(2026, 1, 11)
    days = [start + timedelta(days=offset) for offset in range(-40, 7)]
    daily_rows = [
        ("toys", day, Decimal(100 * day.weekday() if day < start else 10**6))
        for day in days
    ]
    schema = "category_name string, order_date date, revenue decimal(38,2)"
    forecast_df = forecast_daily_revenue(frame(daily_rows, schema), start, 7)
    assert tuples(forecast_df, "order_date", "forecast_revenue") == [
        (day, 100 * day.weekday()) for day in days[-7:]
    ]


def test_scores_do_not_depend_on_future_orders(spark, small_shop):
    lines_df = purchases(open_silver(spark, small_shop), "order_id")
    cutoff = date(2026, 1, 4)
    full = score_buyers(lines_df, cutoff)
    truncated = score_buyers(lines_df.where(col("order_date") < cutoff), cutoff)
    assert_same_rows(full.drop("bought_again"), truncated.drop("bought_again"))


def test_category_prediction_has_no_label_leakage(frame):
    labelled = (
        [("toy", "wooden train")] * 3
        + [("bks", "short novel")] * 3
        + [("odd", "wooden train zeppelin")]
    )
    rows = [
        (f"P{i}", *product) for i, product in enumerate([*labelled, (None, "novel")])
    ]
    null_features = dict.fromkeys(
        ["weight_grams", "length_cm", "width_cm", "height_cm"], lit(None).cast("double")
    )
    products_df = frame(
        rows, "product_id string, known_code string, title string"
    ).withColumns(null_features)
    predictions_df = predict_categories(
        products_df.withColumn("brand_code", col("product_id"))
    )
    assert tuples(predictions_df)[-2:] == [("P6", "odd", "toy"), ("P7", None, "bks")]
