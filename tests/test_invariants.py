"""Relations that must hold between the models on real tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ordermesh.operators import fleet, marketing, support
from ordermesh.plans import jobs


@pytest.fixture(scope="module")
def ctx(spark, data_root):
    return jobs.context(spark, str(data_root / "sf0.01"))


def test_city_rows_sum_to_zone_subtotal(ctx):
    heat = fleet.zone_heatmap(ctx.attributed_orders, ctx.order_milestones, ctx.dim_restaurant, ctx.tickets, ctx.dim_driver)
    # Real cities only: a NULL city also reads 'all' and joins the subtotals.
    cities = heat.filter(F.col("city") != "all").groupBy("delivery_zone").agg(F.sum("cnt_delivery_request").alias("s"))
    null_city = (
        ctx.attributed_orders.join(ctx.dim_restaurant.select("restaurant_id", "city"), "restaurant_id", "left")
        .filter(F.col("city").isNull()).groupBy("delivery_zone").agg(F.count_distinct("order_id").alias("n"))
    )
    totals = heat.filter(F.col("city") == "all").groupBy("delivery_zone").agg(F.max("cnt_delivery_request").alias("t"))
    rows = (
        totals.filter(F.col("delivery_zone").isNotNull())
        .join(cities, "delivery_zone", "left").join(null_city, "delivery_zone", "left").collect()
    )
    assert rows
    for r in rows:
        assert r.t == (r.s or 0) + (r.n or 0), r


def test_retained_within_returned_within_targeted(ctx):
    rows = marketing.customer_retargeting(ctx.attributed_orders, ctx.dim_campaign).collect()
    for r in rows:
        if r.cnt_customers_targeted:
            assert 0 <= r.ratio_retained_customer <= r.ratio_returned_customer <= 1


def test_histogram_totals_match_ticket_counts(ctx):
    profile = fleet.driver_profile(ctx.dim_driver, ctx.attributed_orders, ctx.order_milestones, ctx.tickets)
    ranked = {r.driver_id: r.total_complainted for r in support.report_driver_complaints(profile).collect()}
    direct = {
        r.driver_id: r.n
        for r in support.resolved_complaints(ctx.tickets, "rider").filter(F.col("driver_id").isNotNull())
        .groupBy("driver_id", "issue_sub_type").agg(F.count_distinct("ticket_id").alias("k"))
        .groupBy("driver_id").agg(F.sum("k").alias("n")).collect()
    }
    assert ranked == direct


def test_results_survive_repartitioning(ctx):
    base = marketing.campaign_lifetime(ctx.dim_campaign, ctx.interactions, ctx.attributed_orders)
    shuffled = marketing.campaign_lifetime(
        ctx.dim_campaign, ctx.interactions.repartition(7), ctx.attributed_orders.repartition(3)
    )
    cols = ["campaign_id", "cnt_exposure", "cnt_customer_conversion_completed", "cnt_customer_acquistion_completed"]
    assert sorted(base.select(cols).collect()) == sorted(shuffled.select(cols).collect())
