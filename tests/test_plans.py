"""Physical plans stay JVM-side, avoid nested loops and keep filters at the scan."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from ordermesh.operators import attribution, fleet, marketing, quality, support
from ordermesh.operators.dimensions import dim_date
from ordermesh.plans import jobs

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df, mode: str = "simple") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


@pytest.fixture(scope="module")
def ctx(spark, data_root):
    return jobs.context(spark, str(data_root / "sf0.01"))


def _models(spark, ctx):
    return {
        "campaign_daily": marketing.campaign_daily(dim_date(spark), ctx.dim_campaign, ctx.interactions, ctx.attributed_orders),
        "campaign_lifetime": marketing.campaign_lifetime(ctx.dim_campaign, ctx.interactions, ctx.attributed_orders),
        "customer_profile": marketing.customer_profile(ctx.dim_customer, ctx.sources.app_sessions, ctx.attributed_orders, ctx.interactions),
        "customer_retargeting": marketing.customer_retargeting(ctx.attributed_orders, ctx.dim_campaign),
        "driver_profile": fleet.driver_profile(ctx.dim_driver, ctx.attributed_orders, ctx.order_milestones, ctx.tickets),
        "zone_heatmap": fleet.zone_heatmap(ctx.attributed_orders, ctx.order_milestones, ctx.dim_restaurant, ctx.tickets, ctx.dim_driver),
        "order_economics": fleet.order_economics(ctx.attributed_orders, ctx.interactions, ctx.driver_incentives, ctx.tickets),
        "complaints_daily": support.complaints_daily(ctx.tickets),
    }


def test_no_python_or_nested_loop_operators(spark, ctx):
    for name, df in _models(spark, ctx).items():
        plan = _plan(df)
        for op in FORBIDDEN:
            assert op not in plan, f"{name} plans {op}"


def _before_exchange(plan, what):
    """Aggregations named ``what`` of a plan, as (grouping keys, functions)."""
    return re.findall(rf"{what}\(keys=\[([^\]]*)\], functions=\[([^\n]*)\]\)", plan)


def test_reach_sends_no_sketch_per_interaction(spark, ctx):
    aggregates = _before_exchange(_plan(marketing.campaign_daily_reach_approx(ctx.interactions)), "Aggregate")
    assert any("approx_count_distinct" in functions for _, functions in aggregates)
    assert not [keys for keys, functions in aggregates if "approx_count_distinct" in functions and "interaction_id" in keys]


def test_child_keys_are_counted_before_they_are_looked_up(spark, ctx):
    tables = {name: getattr(ctx, name) for name in ("interactions", "dim_campaign")}
    rules = [("interactions", "campaign_id", "dim_campaign", "campaign_id")]
    # With few parents the join is a broadcast, which needs no shuffle and comes first.
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(quality.relationship_violation_counts(tables, rules))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    child_side = plan[plan.index("LeftAnti"):]
    assert child_side.index("functions=[partial_count(1)]") < child_side.index("FileScan")


def test_looked_up_keys_stay_spread_over_all_partitions(spark):
    # Made-up ids: most have a parent, one parent is listed twice, one child row has no id.
    tables = {
        "children": spark.range(1000).selectExpr("nullif(id, 7) AS id").union(spark.range(995, 1000)),
        "parents": spark.range(990).union(spark.range(1)),
    }
    found = quality.relationship_violation_counts(tables, [("children", "id", "parents", "id")])
    assert [(row.violations, row.passed) for row in found.collect()] == [(15, False)]
    # Adaptive execution merges other partitions by their compressed size.
    lookup = _plan(found)
    assert "REPARTITION_BY_NUM" in lookup[lookup.index("LeftAnti"):]


def test_first_touch_sorts_no_single_interaction(spark, ctx):
    profile = marketing.customer_profile(ctx.dim_customer, ctx.sources.app_sessions, ctx.attributed_orders, ctx.interactions)
    for keys, functions in _before_exchange(_plan(profile), "HashAggregate"):
        if "min(interaction_datetime" in functions:
            assert "campaign_id" in keys
            break
    else:
        raise AssertionError("the earliest time per campaign is not hash-aggregated")


def test_attribution_shuffles_order_rows_once(spark, ctx):
    plan = _plan(attribution.multi_touch_attribution(ctx.sources.order_transactions, ctx.sources.campaign_interactions))
    shuffles = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    by_order = {re.sub(r"#\d+|, \d+$", "", keys) for keys in shuffles if "order_id" in keys}
    assert by_order == {"order_id"}
    # Repeated rows of an order are dropped before they are sent.
    assert re.search(r"Exchange hashpartitioning\(order_id[^\n]*\n[^\n]*WindowGroupLimit", plan)


def test_windows_are_partitioned(spark, ctx):
    plan = _plan(marketing.customer_retargeting(ctx.attributed_orders, ctx.dim_campaign))
    for line in plan.splitlines():
        if "Window [" in line:
            assert "customer_id" in line.split("]")[-2] or "customer_id" in line, line


def test_conversion_filter_reaches_the_scan(spark, ctx):
    plan = _plan(ctx.attributed_orders)
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,conversion), IsNotNull(order_id)]" in plan


def test_scans_read_only_needed_columns(spark, ctx):
    plan = _plan(support.report_resolution(ctx.tickets), "formatted")
    schema = next(line for line in plan.splitlines() if line.startswith("ReadSchema:"))
    assert schema == (
        "ReadSchema: struct<issue_type:string,issue_sub_type:string,opened_datetime:timestamp_ntz,"
        "resolved_datetime:timestamp_ntz,status:string,csat_score:int>"
    )
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,resolved)]" in plan


def test_null_join_keys_spread_over_partitions(spark):
    from pyspark.sql import functions as F

    from ordermesh.functions import left_join_nonnull

    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        # Nine rows in ten carry a NULL key, as interactions without an order do.
        left = spark.range(20000).select(
            F.when(F.col("id") % 10 == 0, F.col("id").cast("string")).alias("k"), F.col("id").alias("v")
        )
        right = spark.range(0, 20000, 10).select(F.col("id").cast("string").alias("k"), F.lit(1).alias("w"))

        def largest_task(df):
            return max(r["count"] for r in df.groupBy(F.spark_partition_id().alias("p")).count().collect())

        assert largest_task(left.join(right, "k", "left")) >= 18000
        salted = left_join_nonnull(left, right, "k", spread_by=["v"])
        assert largest_task(salted) < 6000
        assert salted.filter("w = 1").count() == 2000
    finally:
        for key, value in saved.items():
            spark.conf.set(key, value)
