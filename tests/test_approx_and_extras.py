"""Jobs without a plain-SQL statement, checked against brute-force versions."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ordermesh.plans import catalog, jobs
from ordermesh.plans.context import BuildContext
from ordermesh.sources import TableStore


def _within(approx, exact):
    if exact is None:
        return approx is None
    if exact < 20:
        return abs(approx - exact) <= 1
    return abs(approx - exact) <= 0.05 * exact


@pytest.fixture(scope="module")
def location(data_root):
    return str(data_root / "sf0.01")


def test_lifetime_approx_within_tolerance(spark, location):
    exact = {r.campaign_id: r for r in jobs.campaign_lifetime(spark, location).collect()}
    approx = {r.campaign_id: r for r in jobs.campaign_lifetime_approx(spark, location).collect()}
    assert exact.keys() == approx.keys()
    counts = ["cnt_exposure", "cnt_interaction", "cnt_conversion",
              "cnt_customer_conversion_completed", "cnt_customer_acquistion_completed"]
    for cid, e in exact.items():
        a = approx[cid]
        for c in counts:
            assert _within(a[c], e[c]), (cid, c, a[c], e[c])
        for c in ["ad_cost_thb", "ad_cost_acquistion_thb", "revenue_thb", "return_on_ad_spend_thb"]:
            assert (a[c] is None) == (e[c] is None) and (e[c] is None or math.isclose(a[c], e[c], rel_tol=1e-9)), (cid, c)


def test_daily_reach_approx_within_tolerance(spark, location):
    ix = jobs.interactions(spark, location).filter(F.col("event_type") == "impression")
    exact = {
        (r.campaign_id, r.interaction_date): (r.n, r.reach)
        for r in ix.groupBy("campaign_id", "interaction_date")
        .agg(F.count_distinct("interaction_id").alias("n"), F.count_distinct("customer_id").alias("reach"))
        .collect()
    }
    approx = {(r.campaign_id, r.interaction_date): r for r in jobs.campaign_daily_reach_approx(spark, location).collect()}
    assert exact.keys() == approx.keys()
    for key, (n, reach) in exact.items():
        assert approx[key].cnt_impression == n
        assert _within(approx[key].approx_reach, reach)


def test_quantiles_are_values_of_the_zone_near_the_target_rank(spark, location):
    ctx = jobs.context(spark, location)
    trips = (
        ctx.attributed_orders.filter("is_net_order")
        .join(ctx.order_milestones, "order_id")
        .filter("order_created_datetime IS NOT NULL AND order_completed_datetime IS NOT NULL")
        .select("order_id", "delivery_zone",
                (F.unix_micros(F.col("order_completed_datetime").cast("timestamp"))
                 - F.unix_micros(F.col("order_created_datetime").cast("timestamp"))).alias("us"))
        .dropDuplicates(["order_id", "delivery_zone"])
        .toPandas()
    )
    got = jobs.delivery_time_quantiles_by_zone(spark, location).toPandas()
    assert len(got) == trips["delivery_zone"].nunique(dropna=False)
    for _, row in got.iterrows():
        zone = trips[trips["delivery_zone"].isna()] if row["delivery_zone"] is None else trips[trips["delivery_zone"] == row["delivery_zone"]]
        values = sorted(zone["us"] / 1e6)
        assert row["cnt_order"] == len(values)
        for q, col in [(0.5, "p50_sec"), (0.9, "p90_sec"), (0.99, "p99_sec")]:
            target = q * len(values)
            ranks = [i + 1 for i, v in enumerate(values) if math.isclose(v, row[col], abs_tol=1e-6)]
            assert ranks, (col, row[col])
            assert min(abs(r - target) for r in ranks) <= max(1.0, 0.01 * len(values)), (col, ranks, target)


def test_order_economics_per_order_has_one_row_per_order(spark, location):
    per_order = jobs.order_economics_per_order(spark, location)
    orders = jobs.context(spark, location).sources.order_transactions
    assert per_order.count() == per_order.select("order_id").distinct().count()
    assert per_order.count() == orders.select("order_id").distinct().count()
    ads = (jobs.interactions(spark, location).filter(F.col("order_id").isNotNull())
           .dropDuplicates(["interaction_id"]).groupBy("order_id").agg(F.sum("ad_cost_thb").alias("ads")))
    comp = (jobs.tickets(spark, location).filter(F.col("order_id").isNotNull())
            .dropDuplicates(["ticket_id"]).groupBy("order_id").agg(F.sum("compensation_amount_thb").alias("comp")))
    checked = per_order.join(ads, "order_id", "left").join(comp, "order_id", "left")
    wrong = checked.filter(
        (F.abs(F.coalesce(F.col("ads"), F.lit(0.0)) - F.col("ad_cost_thb")) > 1e-6)
        | (F.abs(F.coalesce(F.col("comp"), F.lit(0.0)) - F.col("compensation_cost_thb")) > 1e-6)
        | (F.abs(F.col("cost_thb") - F.col("ad_cost_thb") - F.col("incentive_cost_thb") - F.col("compensation_cost_thb")) > 1e-6)
        | (F.abs(F.col("revenue_thb") - F.col("cost_thb") - F.col("margin_thb")) > 1e-6)
    )
    assert wrong.count() == 0


def test_build_one_table_leaves_other_tables_untouched(spark, location, scratch):
    ctx = BuildContext.for_location(spark, location, TableStore(spark, str(scratch / "one_build")))
    catalog.build_one(ctx, "report_complaints_monthly").collect()
    assert ctx.store.exists("complaints_daily") and ctx.store.exists("report_complaints_monthly")
    assert not ctx.store.exists("driver_profile")
    before = sorted(f.name for f in (scratch / "one_build" / "complaints_daily").iterdir())
    row = catalog.build_one(ctx, "report_complaints_monthly").first()
    assert (row.model_name, row.materialization) == ("report_complaints_monthly", "table")
    assert sorted(f.name for f in (scratch / "one_build" / "complaints_daily").iterdir()) == before
