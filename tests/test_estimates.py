"""Test that each approximate query stays within its stated error bound of the exact result."""

import itertools
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.comparison import sql_rows
from tests.shops import customer, append_rows, line, product, write_shop
from tillbook.estimates import queries


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write more customers than a sketch retains, some straddling the heavy-hitter threshold."""
    rng = random.Random(6)
    customer_ids = (
        ["guest"] * 50_000 + ["heavy"] * 750 + ["light"] * 599 + [None] * 8651
    )
    customer_ids += [f"C{rng.randrange(80_000)}" for _ in range(90_000)]
    lines = [
        line(
            customer_id=customer_id,
            product_id=f"P{rng.randrange(3)}",
            order_date=f"1/{rng.randint(1, 2)}/2023",
            profit=rng.gauss(10, 100),
        )
        for customer_id in rng.sample(customer_ids, len(customer_ids))
    ]
    shop_dir = write_shop(
        tmp_path_factory.mktemp("crowded"),
        customer_rows=[
            customer(customer_id, "Ann") for customer_id in set(customer_ids)
        ],
        product_rows=[product(f"P{n}", "Home", f"S{n}") for n in range(3)],
    )
    for batch in itertools.batched(lines, 30_000):
        append_rows(shop_dir, "order_lines", batch)
    return shop_dir


@pytest.fixture(params=["odd_dir", "sample_dir", "crowded_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_active_customers(spark, data_dir):
    customers = defaultdict(list)
    for order_date, customer_id in sql_rows(
        "SELECT OrderDate, CustomerID FROM lines", data_dir
    ):
        if order_date is not None and customer_id is not None:
            for period in f"{order_date:%Y-%m}", f"{order_date:%Y}", "all":
                customers[period].append(customer_id)
    result = queries.approx_active_customers(spark, data_dir).collect()
    assert {row.Period: row.Lines for row in result} == {
        p: len(customers[p]) for p in customers
    }
    for row in result:
        assert row.Customers == pytest.approx(len(set(customers[row.Period])), rel=0.03)


def test_profit_quantiles(spark, data_dir):
    exact_sql = "SELECT Category, list(Cents::DOUBLE) FROM enriched WHERE Cents NOTNULL GROUP BY ALL"
    profits = {
        category: sorted(amounts) for category, amounts in sql_rows(exact_sql, data_dir)
    }
    result = queries.approx_profit_quantiles(spark, data_dir).collect()
    expected_keys = itertools.product(profits, queries.PERCENTILES)
    assert Counter(row[:2] for row in result) == Counter(expected_keys)
    for category, percentile, num_lines, profit in result:
        lower_rank, upper_rank = (
            search(profits[category], profit) for search in (bisect_left, bisect_right)
        )
        assert num_lines == len(profits[category])
        assert lower_rank < upper_rank
        assert (
            100 * lower_rank / num_lines - 0.5
            <= percentile
            <= 100 * upper_rank / num_lines + 0.5
        )


def test_heavy_join_keys(spark, data_dir):
    lines = sql_rows("SELECT CustomerID, ProductID FROM lines", data_dir)
    keys = (key for ids in lines for key in zip(("customer", "product"), ids))
    counts = Counter(key for key in keys if key[1] is not None)
    result = {
        row[:2]: row
        for row in queries.approx_heavy_join_keys(spark, data_dir).collect()
    }
    assert {key for key in counts if counts[key] >= 0.005 * len(lines)} <= set(result)
    for key, row in result.items():
        assert counts[key] >= 0.004 * len(lines)
        assert row.Lines == pytest.approx(counts[key], abs=0.001 * len(lines))
        assert row.TotalLines == len(lines)


def test_customer_overlap(spark, data_dir):
    groups = sql_rows(
        "SELECT SubCategory, list(CustomerID) FROM enriched GROUP BY ALL", data_dir
    )
    customers = {
        sub_category: set(ids)
        for sub_category, ids in groups
        if sub_category is not None
    }
    result = queries.approx_customer_overlap(spark, data_dir).collect()
    assert sorted(row[:2] for row in result) == list(
        itertools.combinations(sorted(customers), 2)
    )
    for left, right, approx_intersection, approx_union in result:
        exact_union = len(customers[left] | customers[right])
        assert approx_union == pytest.approx(exact_union, rel=0.03)
        assert approx_intersection == pytest.approx(
            len(customers[left] & customers[right]), abs=0.03 * exact_union
        )
        assert 0 <= approx_intersection <= approx_union
