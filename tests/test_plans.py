"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from tests.shops import odd_shop, write_shop
from tillbook.jobs import get_all_jobs
from tillbook.plans import queries, stages
from tillbook.sources.delivered import SourceCatalog


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory) -> str:
    """Scale up the edge-case dataset so sampling always finds its hot customer and product keys."""
    tables = odd_shop()
    tables["order_lines"] *= 6
    return write_shop(tmp_path_factory.mktemp("skewed-shop"), **tables)


@pytest.fixture
def plan_of(spark, skewed_dir, capsys):
    def explain(job_name: str) -> str:
        get_all_jobs()[job_name](spark, skewed_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_aggregate_prunes_columns_and_shuffles_once(plan_of):
    plan = plan_of("profit_aggregate")
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert [re.findall(r"(\w+):", schema) for schema in read_schemas] == [
        ["order_date", "customer_id", "product_id", "profit"],
        ["customer_id", "customer_name"],
        ["product_id", "category", "sub_category"],
    ]
    assert "PushedFilters: [IsNotNull(customer_id), IsNotNull(product_id)]" in plan
    assert "partial_sum" in plan
    assert operators(plan).count("Exchange") == 1
    assert "Python" not in plan


def test_lookups_above_broadcast_threshold_use_salted_joins(plan_of, no_broadcast):
    plan = plan_of("profit_aggregate")
    assert "Broadcast" not in plan
    for join_key in "CustomerID", "ProductID":
        assert re.search(rf"hashpartitioning\({join_key}#\d+, _fact_salt", plan)
    assert "ship_date" not in plan


def test_predicates_are_pushed_down_through_salted_joins(
    spark, skewed_dir, no_broadcast, capsys
):
    query = "SELECT * FROM enriched_orders WHERE OrderID = 'O7' AND Country = 'Norland'"
    queries.adhoc_sql_over_views(spark, skewed_dir, query).explain("formatted")
    plan = capsys.readouterr().out
    assert "_fact_salt" in plan
    for predicate in "EqualTo(order_id,O7)", "EqualTo(country,Norland)":
        assert re.search(rf"PushedFilters: .*{re.escape(predicate)}", plan)


def test_preview_joins_only_a_subset_of_each_table(
    spark, large_dir, no_broadcast, monkeypatch
):
    enrich, inputs = stages.enrich_orders, []
    monkeypatch.setattr(
        stages, "enrich_orders", lambda *dfs: inputs.extend(dfs) or enrich(*dfs)
    )
    assert queries.enriched_orders_preview(spark, large_dir).count() == 20
    for subset_df, full_df in zip(
        inputs, SourceCatalog(spark, large_dir).sales(), strict=True
    ):
        assert subset_df.count() < full_df.count() / 5
        assert (
            "Exchange hash"
            not in subset_df._jdf.queryExecution().executedPlan().toString()
        )


def test_recommendation_candidates_are_not_broadcast_even_with_few_customers(plan_of):
    assert "BroadcastExchange" not in operators(plan_of("product_recommendations"))


@pytest.mark.parametrize("job", ["report_top20", "top_products_per_category"])
def test_top_n_applies_partial_limit_before_shuffle(plan_of, job):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(job))


@pytest.mark.parametrize(
    "job",
    [
        "approx_customer_overlap",
        "customer_profit_pareto",
        "order_audit_sample",
        "product_pair_affinity",
        "row_id_gaps",
        "similar_customer_names",
    ],
)
def test_ranking_and_pairwise_jobs_avoid_single_partitions_and_cross_joins(
    plan_of, no_broadcast, no_coalescing, job
):
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop", plan_of(job))
