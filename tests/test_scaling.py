"""Tests for the physical plan properties required to run at scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import expr, spark_partition_id

from yardledger.events.names import resolve_orders
from yardledger.operators import frequent_pairs as pairing
from yardledger.operators.running import prior_sum, with_prior_aggregates
from yardledger.plans import reports, steps
from yardledger.runtime import session_settings, get_shared_folder

# Makes a few megabytes behave like a table that is too large to broadcast or process in one task.
LARGE_TABLE_THRESHOLDS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_skew_join_optimization_applies_between_two_aggregations(spark, plan_of):
    events_df = spark.range(200_000).selectExpr(
        "id", "if(id % 20 = 0, string(id), '0') AS order_id"
    )
    orders_df = spark.range(5000).selectExpr(
        "id AS source_id", "string(id) AS name", "id AS picking_id", "id AS partner_id"
    )
    with session_settings(spark, LARGE_TABLE_THRESHOLDS):
        result_df = (
            resolve_orders(events_df, orders_df)
            .groupBy("order_id")
            .agg(expr("sum(id + picking_id)"))
        )
        result_df.collect()
        assert "skew=true" in plan_of(result_df)


def test_single_large_group_is_distributed_across_partitions(spark, many_tasks):
    df = spark.range(40_000).selectExpr("id", "'only' AS key")
    counted_df = with_prior_aggregates(df, ["key"], ["id"], before=prior_sum("1"))
    sizes_df = counted_df.groupBy(spark_partition_id()).agg(
        expr("count_if(before = id)")
    )
    sizes = [size for _, size in sizes_df.collect()]
    assert sum(sizes) == 40_000
    assert max(sizes) < 8000


def test_oversized_baskets_generate_no_candidate_pairs(spark, monkeypatch):
    observation = Observation()
    generate_candidates = pairing._candidates
    monkeypatch.setattr(
        pairing,
        "_candidates",
        lambda df: generate_candidates(df).observe(
            observation, expr("count(*) AS pairs")
        ),
    )
    oversized_df = spark.range(40_000).selectExpr(
        "id % 2 AS basket", "id DIV 2 AS item"
    )
    basket_items_df = oversized_df.union(spark.sql("VALUES (7L, 1L), (7L, 2L)"))
    assert pairing.frequent_pairs(basket_items_df, 3).collect() == [(1, 2, 3)]
    assert observation.get == {"pairs": 1}


def test_each_extract_is_parsed_once_without_python_udfs(spark, small_tables, plan_of):
    plan = plan_of(steps.upsert_sale_order_lines(spark, small_tables))
    assert plan.count("parseJson(") == 3
    assert "Python" not in plan


@pytest.mark.parametrize("query", [steps.scan_sale_orders, steps.validate_arrivals])
def test_decoder_codegen_stays_below_jit_method_size_limit(
    spark, small_tables, plan_of, query
):
    code = plan_of(query(spark, small_tables), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_tables, plan_of):
    plan = plan_of(reports.rolling_product_demand(spark, small_tables))
    assert "In(state, [done,sale])" in plan
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint,qty:double>" in plan


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
