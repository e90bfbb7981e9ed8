"""Tests that the models beat simple baselines on held-out data and handle edge-case rows."""

import math
from collections import Counter, defaultdict
from datetime import date
from statistics import fmean, median

import numpy as np
import pytest

from tests.comparison import sorted_rows, sql_rows
from tests.files import to_date
from tests.shops import customer, line, odd_shop, product, write_shop
from tillbook.models import queries


@pytest.fixture(scope="module")
def other_future_dir(tmp_path_factory) -> str:
    """Write the edge-case dataset with lines reversed and profits changed from the cutoff on."""
    tables = odd_shop()
    for row in tables["order_lines"]:
        if (to_date(row["order_date"]) or date.min) >= queries.CUTOFF:
            row["profit"] = -123.0
    tables["order_lines"].reverse()
    return write_shop(tmp_path_factory.mktemp("other-future"), **tables)


def earlier_profits(data_dir: str) -> list[float]:
    rows = sql_rows(
        "SELECT Profit FROM lines WHERE Year < 2024 AND Profit NOTNULL", data_dir
    )
    return [profit for (profit,) in rows]


def purchases(data_dir: str, year_filter: str) -> dict[str, set[str]]:
    query = f"""
        SELECT CustomerID, list(ProductID) FROM lines
        WHERE Year {year_filter} AND CustomerID NOTNULL AND ProductID NOTNULL GROUP BY ALL
    """
    return {customer_id: set(items) for customer_id, items in sql_rows(query, data_dir)}


def recommendations(spark, data_dir: str) -> dict[str, list[str]]:
    recs = defaultdict(list)
    for customer_id, rank, item in sorted_rows(
        queries.product_recommendations(spark, data_dir)
    ):
        recs[customer_id].append(item)
        assert rank == len(recs[customer_id])
    return recs


def test_loss_classifier_halves_base_rate_brier_score(spark, sample_dir):
    base_rate = fmean(profit < 0 for profit in earlier_profits(sample_dir))
    scored = (
        queries.loss_line_classifier(spark, sample_dir)
        .dropna(subset="IsLoss")
        .collect()
    )
    brier_score = fmean((row.LossProbability - row.IsLoss) ** 2 for row in scored)
    assert brier_score <= 0.5 * fmean((base_rate - row.IsLoss) ** 2 for row in scored)


def test_profit_regression_beats_median_baseline(spark, sample_dir):
    median_profit = median(earlier_profits(sample_dir))
    scored = (
        queries.line_profit_regression(spark, sample_dir)
        .dropna(subset="Profit")
        .collect()
    )
    mae = fmean(abs(row.PredictedProfit - row.Profit) for row in scored)
    assert mae <= 0.7 * fmean(abs(median_profit - row.Profit) for row in scored)


@pytest.mark.parametrize(
    ("job", "truth"),
    [
        (queries.loss_line_classifier, "Profit < 0"),
        (queries.line_profit_regression, "Profit"),
    ],
)
def test_scores_all_holdout_lines_without_target_leakage(
    spark, odd_dir, other_future_dir, job, truth
):
    scored = job(spark, odd_dir).collect()
    holdout_query = (
        f"SELECT RowID, OrderID, ProductID, {truth} FROM lines WHERE Year >= 2024"
    )
    assert sorted_rows(row[:-1] for row in scored) == sorted_rows(
        sql_rows(holdout_query, odd_dir)
    )
    predictions = sorted(row[-1] for row in scored)
    assert all(map(math.isfinite, predictions))
    perturbed_predictions = sorted(
        row[-1] for row in job(spark, other_future_dir).collect()
    )
    assert perturbed_predictions == pytest.approx(predictions, rel=1e-9)


@pytest.mark.parametrize(
    "job", [queries.loss_line_classifier, queries.line_profit_regression]
)
@pytest.mark.parametrize(
    "earlier", [[], [line()], [line(price=None, quantity=None, profit=0.0)]]
)
def test_scores_lines_with_little_or_no_training_data(spark, tmp_path, job, earlier):
    data_dir = write_shop(tmp_path, order_lines=[*earlier, line(order_date="1/1/2024")])
    (scored,) = job(spark, data_dir).collect()
    assert math.isfinite(scored[-1])


@pytest.mark.parametrize(
    ("price", "margin"), [("10", 0.2), ("10", 12.0), ("0.00001", 0.2)]
)
def test_profit_regression_learns_margin_despite_outliers(
    spark, tmp_path, price, margin
):
    inliers = [line(price=price, profit=float(price) * margin)] * 200
    outliers = [
        line(profit=1e300),
        line(price="9" * 308, quantity=5),
        line(discount=1e300, profit=-1e9),
    ]
    data_dir = write_shop(
        tmp_path,
        order_lines=[*inliers, *outliers, line(price=price, order_date="1/1/2024")],
    )
    (scored,) = queries.line_profit_regression(spark, data_dir).collect()
    assert scored.PredictedProfit == pytest.approx(float(price) * margin, rel=0.01)


@pytest.mark.parametrize(("shop", "allowed"), [("sample_dir", 1.0), ("large_dir", 0.5)])
def test_forecast_beats_monthly_mean_baseline(spark, request, shop, allowed):
    data_dir = request.getfixturevalue(shop)
    mean_query = "SELECT Category, sum(Cents) / 48 FROM enriched WHERE Year BETWEEN 2020 AND 2023"
    means = dict(sql_rows(f"{mean_query} AND Category NOTNULL GROUP BY ALL", data_dir))
    actual_query = "SELECT Category, month(OrderDate), sum(Cents)::DOUBLE FROM enriched WHERE Year = 2024"
    actual = {
        row[:2]: row[2] for row in sql_rows(f"{actual_query} GROUP BY ALL", data_dir)
    }
    result = queries.monthly_profit_forecast(spark, data_dir).collect()
    assert sorted_rows(row[:3] for row in result) == [
        (category, date(2024, month, 1), actual.get((category, month)) or 0)
        for category in sorted(means)
        for month in range(1, 13)
    ]
    error = sum(abs(row.ForecastProfit - row.ActualProfit) for row in result)
    assert error < allowed * sum(
        abs(means[row.Category] - row.ActualProfit) for row in result
    )


def test_forecast_extrapolates_noiseless_trend_and_seasonality(spark, tmp_path):
    def profit(year: int, month: int) -> float:
        return (100.0 + 12 * (year - 2020) + month) * (3 if month == 12 else 1)

    months = [(year, month) for year in range(2020, 2024) for month in range(1, 13)]
    training_lines = [
        line(order_date=f"1/{m}/{y}", profit=profit(y, m)) for y, m in months
    ]
    out_of_window_lines = [
        line(order_date=day, profit=1e6) for day in ("31/12/2019", "1/1/2024")
    ]
    data_dir = write_shop(
        tmp_path,
        order_lines=training_lines + out_of_window_lines,
        customer_rows=[customer("C1", "Ann")],
        product_rows=[product("P1", "Home", "Lamps")],
    )
    forecast = [
        row[-1] for row in sorted_rows(queries.monthly_profit_forecast(spark, data_dir))
    ]
    assert forecast == pytest.approx([profit(2024, month) for month in range(1, 13)])


@pytest.mark.parametrize("shop", ["sample_dir", "large_dir"])
def test_value_clusters_have_low_within_cluster_variance(spark, request, shop):
    result = queries.customer_value_clusters(
        spark, request.getfixturevalue(shop)
    ).collect()
    features = np.array([row[1:4] for row in result])
    points = np.sign(features) * np.log1p(np.abs(features))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row.Cluster for row in result])
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    nearest_centroid = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.4 * (points**2).sum()


@pytest.mark.parametrize("shop", ["odd_dir", "small_dir"])
def test_rfm_features_match_reference_sql(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    query = """
        SELECT CustomerID, DATE '2025-01-01' - max(OrderDate), count(DISTINCT OrderID),
               coalesce(sum(Cents), 0)::DOUBLE
        FROM lines WHERE CustomerID NOTNULL AND OrderDate NOTNULL GROUP BY ALL
    """
    result_df = queries.customer_value_clusters(spark, data_dir).where(
        "Cluster BETWEEN 0 AND 4"
    )
    assert sorted_rows(result_df.drop("Cluster")) == sorted_rows(
        sql_rows(query, data_dir)
    )


@pytest.mark.parametrize("shop", ["sample_dir", "large_dir"])
def test_recommendations_beat_popularity_baseline(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    history = purchases(data_dir, "< 2024")
    holdout = purchases(data_dir, ">= 2024")
    buyer_counts = Counter(item for purchased in history.values() for item in purchased)
    ranking = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    best_sellers = {
        customer_id: [
            item for item in ranking[: len(purchased) + 10] if item not in purchased
        ][:10]
        for customer_id, purchased in history.items()
    }

    def count_hits(recs: dict[str, list[str]]) -> int:
        return sum(
            not items.isdisjoint(recs.get(customer_id, []))
            for customer_id, items in holdout.items()
        )

    assert count_hits(recommendations(spark, data_dir)) > 1.05 * count_hits(
        best_sellers
    )


def test_recommendations_are_unpurchased_complete_and_deterministic(
    spark, odd_dir, other_future_dir
):
    history = purchases(odd_dir, "< 2024")
    recs = recommendations(spark, odd_dir)
    assert recs == recommendations(spark, other_future_dir)
    assert set(recs) <= set(history)
    all_items = set.union(*history.values())
    for customer_id, purchased in history.items():
        assert set(recs[customer_id]) <= all_items - purchased
        assert (
            len(set(recs[customer_id]))
            == len(recs[customer_id])
            == min(10, len(all_items - purchased))
        )


def test_recommends_remaining_products_when_history_is_common_to_all_customers(
    spark, tmp_path
):
    train = [line(), line(customer_id="C2"), line(customer_id="C2", product_id="P2")]
    holdout = [line(product_id=item, order_date="1/1/2024") for item in ("P2", "P3")]
    assert recommendations(
        spark, write_shop(tmp_path, order_lines=train + holdout)
    ) == {"C1": ["P2"]}


@pytest.mark.parametrize(("shop", "needed"), [("sample_dir", 0.7), ("large_dir", 0.85)])
def test_category_prediction_accuracy_on_holdout_products(spark, request, shop, needed):
    data_dir = request.getfixturevalue(shop)
    result = queries.product_category_prediction(spark, data_dir).collect()
    query = """
        SELECT product_id, product_name, category, coalesce(product_id[-1] IN ('0', '5'), false)
        FROM product_rows WHERE product_name NOTNULL
    """
    assert sorted_rows(row[:-1] for row in result) == sorted_rows(
        sql_rows(query, data_dir)
    )
    labeled_holdout = [
        row for row in result if row.Withheld and row.Category is not None
    ]
    assert (
        fmean(row.PredictedCategory == row.Category for row in labeled_holdout)
        >= needed
    )


def test_category_prediction_ignores_holdout_labels_and_defaults_to_majority_class(
    spark, tmp_path
):
    products = [
        ("P1", "Oak Lamp", "Home"),
        ("P2", "Red Lamp", "Home"),
        (None, "Red Kite", "Toys"),
        ("P5", "Red Kite", "Secret"),
        ("P7", "42", None),
        ("P8", None, "Toys"),
    ]
    rows = [
        dict(zip(("product_id", "product_name", "category"), row)) for row in products
    ]
    result_df = queries.product_category_prediction(
        spark, write_shop(tmp_path, product_rows=rows)
    )
    predictions = dict(result_df.select("ProductID", "PredictedCategory").collect())
    assert predictions == {
        "P1": "Home",
        "P2": "Home",
        None: "Toys",
        "P5": "Toys",
        "P7": "Home",
    }
