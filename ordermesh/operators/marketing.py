"""Campaign funnel, customer profile, acquisition and retargeting.

The funnel measures (exposures, clicks, conversions, converting and acquired
customers, ad cost, acquisition cost and revenue) are computed once, by
:func:`funnel`, at any grain: campaign-day, campaign-month or lifetime.

Scale notes. Interactions are the largest table and one campaign may hold a
large share of them, so every exact distinct count is taken in two steps:
first group by (grain, counted id), which spreads a hot campaign over all
tasks and removes repeats, then count per grain with map-side combining.
Interactions without an order (most of them) bypass the order join through
:func:`~ordermesh.functions.left_join_nonnull`, so they are shuffled only once,
by the funnel's own aggregation. The order side of that join is
first reduced to one row per order with its row counts, so an interaction's
weight in cost and revenue sums is a multiplication, not a row explosion.
"""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import days_between, label_all, left_join_nonnull, month_start, seconds_crossed
from .dimensions import CAMPAIGN_ATTRIBUTES

FUNNEL_MEASURES = [
    "cnt_exposure", "cnt_interaction", "cnt_conversion",
    "cnt_customer_conversion_completed", "cnt_customer_acquistion_completed",
    "ad_cost_acquistion_thb", "ad_cost_thb", "revenue_thb",
]

# The fixed daily reporting window of the campaign calendar.
DAILY_WINDOW_START = dt.date(2023, 12, 31)
DAILY_WINDOW_END = dt.date(2024, 12, 30)


# --------------------------------------------------------------------------
# Funnel
# --------------------------------------------------------------------------

def order_match_weights(attributed: DataFrame) -> DataFrame:
    """Per order: attributed rows, and how many of them are net orders."""
    return attributed.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.count_if(F.col("is_net_order")).alias("net_order_rows"),
    )


def funnel_rows(interactions_df: DataFrame, attributed: DataFrame) -> DataFrame:
    """Interactions with their match weights against attributed order rows.

    An interaction matched to ``m`` attributed rows, ``k`` of them net, stands
    for ``m`` joined rows (``k`` net); unmatched it stands for one row, none net.
    """
    weights = order_match_weights(attributed)
    # Most interactions name no order: they skip the join's shuffle entirely.
    joined = left_join_nonnull(interactions_df, weights, "order_id", split=True)
    return joined.select(
        "interaction_id", "campaign_id", "customer_id", "interaction_date",
        "interaction_datetime", "event_type", "ad_cost_thb", "revenue_thb", "is_new_customer",
        F.coalesce(F.col("order_rows"), F.lit(1)).alias("match_rows"),
        F.coalesce(F.col("net_order_rows"), F.lit(0)).alias("net_match_rows"),
    )


def funnel(rows: DataFrame, grain: list[str]) -> DataFrame:
    """Funnel measures per ``grain`` over :func:`funnel_rows` output.

    Each row contributes an interaction item and, when it is a conversion on a
    net order, a customer item; both are counted exactly in one shuffle keyed
    by (grain, kind, item), then summed per grain.
    """
    is_conversion = F.col("event_type") == "conversion"
    net = F.col("net_match_rows") > 0
    converting = is_conversion & net
    items = F.array(
        F.struct(F.lit(0).alias("kind"), F.col("interaction_id").alias("item")),
        F.when(converting & F.col("customer_id").isNotNull(),
               F.struct(F.lit(1).alias("kind"), F.col("customer_id").alias("item"))),
    )
    exploded = (
        rows.select(
            *grain, "event_type", "ad_cost_thb", "revenue_thb", "is_new_customer",
            "match_rows", "net_match_rows", F.explode(items).alias("it"),
        )
        .filter(F.col("it").isNotNull())
        .select("*", F.col("it.kind").alias("kind"), F.col("it.item").alias("item"))
        .drop("it")
    )

    kind_item = F.col("kind") == 0
    per_item = exploded.groupBy(*grain, "kind", "item").agg(
        F.max(kind_item & (F.col("event_type") == "impression")).alias("is_exposure"),
        F.max(kind_item & (F.col("event_type") == "click")).alias("is_click"),
        F.max(kind_item & is_conversion).alias("is_conversion"),
        F.max((F.col("kind") == 1) & F.coalesce(F.col("is_new_customer"), F.lit(False))).alias("is_acquired"),
        F.sum(F.when(kind_item, F.col("ad_cost_thb") * F.col("match_rows"))).alias("ad_cost"),
        F.sum(F.when(kind_item & net, F.col("revenue_thb") * F.col("net_match_rows"))).alias("revenue"),
        F.sum(F.when(kind_item & converting & F.coalesce(F.col("is_new_customer"), F.lit(False)),
                     F.col("ad_cost_thb") * F.col("net_match_rows"))).alias("acquisition_cost"),
    )
    customer = F.col("kind") == 1
    return per_item.groupBy(*grain).agg(
        F.count_if(F.col("is_exposure")).alias("cnt_exposure"),
        F.count_if(F.col("is_click")).alias("cnt_interaction"),
        F.count_if(F.col("is_conversion")).alias("cnt_conversion"),
        F.count_if(customer).alias("cnt_customer_conversion_completed"),
        F.count_if(customer & F.col("is_acquired")).alias("cnt_customer_acquistion_completed"),
        F.sum("acquisition_cost").alias("ad_cost_acquistion_thb"),
        F.sum("ad_cost").alias("ad_cost_thb"),
        F.sum("revenue").alias("revenue_thb"),
    )


def _campaign_days(campaigns: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Each campaign once per day it runs inside [start, end]; empty ranges dropped."""
    first = F.greatest(F.col("start_date"), F.lit(start))
    last = F.least(F.col("end_date"), F.lit(end))
    bounded = F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    return campaigns.filter(bounded & (first <= last)).select(
        *CAMPAIGN_ATTRIBUTES, F.explode(F.sequence(first, last)).alias("report_date")
    )


def campaign_daily(
    spark_calendar: DataFrame,
    campaigns: DataFrame,
    interactions_df: DataFrame,
    attributed: DataFrame,
    start: dt.date = DAILY_WINDOW_START,
    end: dt.date = DAILY_WINDOW_END,
    rows: DataFrame | None = None,
) -> DataFrame:
    """Funnel per campaign per day it runs, within ``[start, end]``.

    ``spark_calendar`` has a ``date_day`` column (see ``dim_date``). A day
    with no running campaign gives one row that is NULL apart from the date.
    Interactions outside their campaign's dates are not counted. Campaign
    date ranges are exploded to days and equi-joined, so no range join or
    nested loop is planned; the exploded side is bounded by campaigns times
    the window length. ``rows`` may pass :func:`funnel_rows` computed once
    for several funnels.
    """
    days = spark_calendar.filter(F.col("date_day").between(F.lit(start), F.lit(end))).select(
        F.col("date_day").alias("report_date")
    )
    running = _campaign_days(campaigns, start, end)
    calendar = days.join(running, "report_date", "left")
    rows = funnel_rows(interactions_df, attributed) if rows is None else rows
    in_window = rows.filter(
        # Date literals cast to zone-less midnights, independent of any time zone.
        (F.col("interaction_datetime") >= F.lit(start).cast("timestamp_ntz"))
        & (F.col("interaction_datetime") < F.lit(end + dt.timedelta(days=1)).cast("timestamp_ntz"))
    )
    measures = funnel(in_window, ["campaign_id", "interaction_date"])
    out = calendar.join(
        measures,
        (calendar["campaign_id"] == measures["campaign_id"]) & (calendar["report_date"] == measures["interaction_date"]),
        "left",
    )
    return out.select(
        calendar["report_date"], *[calendar[c] for c in CAMPAIGN_ATTRIBUTES],
        "cnt_exposure", "cnt_interaction", "cnt_customer_conversion_completed",
        "ad_cost_thb", "revenue_thb",
    )


def campaign_lifetime(
    campaigns: DataFrame, interactions_df: DataFrame, attributed: DataFrame, rows: DataFrame | None = None
) -> DataFrame:
    """Lifetime funnel per campaign, cost per acquired customer, revenue minus cost."""
    rows = funnel_rows(interactions_df, attributed) if rows is None else rows
    measures = funnel(rows, ["campaign_id"])
    return _lifetime_output(campaigns, measures)


def _lifetime_output(campaigns: DataFrame, measures: DataFrame) -> DataFrame:
    out = campaigns.select(*CAMPAIGN_ATTRIBUTES).join(measures, "campaign_id", "left")
    return out.select(
        *CAMPAIGN_ATTRIBUTES, *FUNNEL_MEASURES,
        F.try_divide(F.col("ad_cost_acquistion_thb"), F.col("cnt_customer_acquistion_completed").cast("double"))
        .alias("cost_per_acquired_customer"),
        (F.col("revenue_thb") - F.col("ad_cost_thb")).alias("return_on_ad_spend_thb"),
    )


def report_campaign_monthly(
    interactions_df: DataFrame, attributed: DataFrame, rows: DataFrame | None = None
) -> DataFrame:
    """Funnel per campaign and month over all interactions, with no date window."""
    rows = funnel_rows(interactions_df, attributed) if rows is None else rows
    rows = rows.withColumn("report_month", month_start(F.col("interaction_date")))
    measures = funnel(rows, ["campaign_id", "report_month"])
    return measures.select(
        "campaign_id", "report_month",
        F.col("cnt_exposure").alias("monthly_cnt_exposure"),
        F.col("cnt_interaction").alias("monthly_cnt_interaction"),
        F.col("cnt_conversion").alias("monthly_cnt_conversion"),
        F.col("cnt_customer_conversion_completed").alias("monthly_cnt_customer_conversion_completed"),
        F.col("ad_cost_thb").alias("monthly_ad_cost_thb"),
        F.col("revenue_thb").alias("monthly_revenue_thb"),
    )


# Relative standard deviation of the HyperLogLog++ sketches in the fast variants:
# 0.015 gives 8192 registers, so a 5% error is more than four deviations away.
APPROX_RSD = 0.015


def campaign_lifetime_approx(
    campaigns: DataFrame, interactions_df: DataFrame, attributed: DataFrame, rsd: float = APPROX_RSD
) -> DataFrame:
    """:func:`campaign_lifetime` with sketched distinct counts, in one aggregation.

    Sums stay exact. The per-item shuffle of the exact funnel is replaced by
    HyperLogLog++ sketches merged map-side, so interactions are shuffled only
    as one small sketch row per campaign and task.
    """
    rows = funnel_rows(interactions_df, attributed)
    is_conversion = F.col("event_type") == "conversion"
    net = F.col("net_match_rows") > 0
    new = F.coalesce(F.col("is_new_customer"), F.lit(False))
    iid = F.col("interaction_id")

    def approx(cond: Column, col: Column) -> Column:
        return F.approx_count_distinct(F.when(cond, col), rsd)

    measures = rows.groupBy("campaign_id").agg(
        approx(F.col("event_type") == "impression", iid).alias("cnt_exposure"),
        approx(F.col("event_type") == "click", iid).alias("cnt_interaction"),
        approx(is_conversion, iid).alias("cnt_conversion"),
        approx(is_conversion & net, F.col("customer_id")).alias("cnt_customer_conversion_completed"),
        approx(is_conversion & net & new, F.col("customer_id")).alias("cnt_customer_acquistion_completed"),
        F.sum(F.when(is_conversion & net & new, F.col("ad_cost_thb") * F.col("net_match_rows"))).alias("ad_cost_acquistion_thb"),
        F.sum(F.col("ad_cost_thb") * F.col("match_rows")).alias("ad_cost_thb"),
        F.sum(F.when(net, F.col("revenue_thb") * F.col("net_match_rows"))).alias("revenue_thb"),
    )
    return _lifetime_output(campaigns, measures)


def campaign_daily_reach_approx(interactions_df: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Impressions (exact) and sketched distinct customers per campaign and day.

    The two counts are aggregated apart: in one aggregation, the exact count
    would send a sketch along with every interaction. Their small results meet
    in a union, which also keeps days and campaigns that are NULL.
    """
    grain = ["campaign_id", "interaction_date"]
    impressions = interactions_df.filter(F.col("event_type") == "impression")
    counted = impressions.select(*grain, "interaction_id").distinct().groupBy(*grain).agg(
        F.count("interaction_id").alias("cnt_impression"), F.lit(0).cast("long").alias("approx_reach")
    )
    reached = impressions.groupBy(*grain).agg(
        F.lit(0).cast("long").alias("cnt_impression"),
        F.approx_count_distinct("customer_id", rsd).alias("approx_reach"),
    )
    return counted.unionByName(reached).groupBy(*grain).agg(
        F.max("cnt_impression").alias("cnt_impression"), F.max("approx_reach").alias("approx_reach")
    )


def campaign_budget_utilization(campaign_master: DataFrame, interactions_df: DataFrame) -> DataFrame:
    """Ad spend so far against each campaign's budget; repeats of an id count once."""
    per_interaction = interactions_df.groupBy("campaign_id", "interaction_id").agg(F.max("ad_cost_thb").alias("ad_cost"))
    spent = per_interaction.groupBy("campaign_id").agg(F.sum("ad_cost").alias("spent"))
    out = campaign_master.select("campaign_id", "budget").join(spent, "campaign_id", "left")
    ratio = F.when(F.col("budget") > 0, F.col("spent_thb") / F.col("budget"))
    return out.select(
        "campaign_id", "budget", F.coalesce(F.col("spent"), F.lit(0.0)).alias("spent_thb")
    ).select("campaign_id", "budget", "spent_thb", ratio.alias("utilization_ratio"), (ratio > 1).alias("over_budget"))


def orders_with_multiple_conversions(interactions_df: DataFrame) -> DataFrame:
    """Orders claimed by two or more distinct conversion interactions."""
    conv = interactions_df.filter((F.col("event_type") == "conversion") & F.col("order_id").isNotNull())
    per_order = conv.groupBy("order_id").agg(
        F.count_distinct("interaction_id").alias("cnt_conversion"),
        F.count_distinct("campaign_id").alias("cnt_campaign"),
        F.min("interaction_datetime").alias("first_conversion_datetime"),
    )
    return per_order.filter(F.col("cnt_conversion") >= 2)


# --------------------------------------------------------------------------
# Customers
# --------------------------------------------------------------------------

def _earliest(ts: Column, value: Column, cond: Column | None = None) -> Column:
    """Struct (time, value) of the earliest non-NULL time; ties to the smallest value."""
    keep = ts.isNotNull() if cond is None else (cond & ts.isNotNull())
    return F.min(F.when(keep, F.struct(ts.alias("t"), value.alias("v"))))


def customer_profile(
    customers: DataFrame, app_sessions: DataFrame, attributed: DataFrame, interactions_df: DataFrame
) -> DataFrame:
    """Per customer: activity, order spend, engagement, first touch and first conversion.

    ``latest_active_datetime`` is by definition the *earliest* session end,
    not the latest; downstream retention figures rely on it. Each input is reduced to one row per customer before the
    joins, and all joins are on ``customer_id``, so the reduced inputs stay
    co-partitioned.
    """
    sessions = app_sessions.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("session_start").alias("first_active_datetime"),
        F.min("session_end").alias("latest_active_datetime"),
    )

    # Counts, sums and times are hash-aggregated in two steps (per order, then
    # per customer); the first attributed conversion and the first touch need
    # a (time, campaign) minimum, which Spark aggregates by sorting, so they
    # are taken in one step over just the rows that can supply them.
    net = F.col("is_net_order")
    customer_orders = attributed.filter(F.col("customer_id").isNotNull())
    per_order = customer_orders.groupBy("customer_id", "order_id").agg(
        F.max(net).alias("any_net"),
        F.sum(F.when(net, F.col("total_amount_thb"))).alias("net_amount"),
        F.count(F.when(net, F.col("total_amount_thb"))).alias("net_amount_rows"),
        F.min("order_datetime").alias("first_dt"),
        F.max("order_datetime").alias("last_dt"),
    )
    orders = per_order.groupBy("customer_id").agg(
        F.count_if(F.col("any_net")).alias("total_net_orders"),
        F.count("order_id").alias("total_gross_orders"),
        F.sum("net_amount").alias("total_spent_thb"),
        F.try_divide(F.sum("net_amount"), F.sum("net_amount_rows").cast("double")).alias("avg_order_value_thb"),
        F.min("first_dt").alias("first_order_datetime"),
        F.max("last_dt").alias("latest_order_datetime"),
    )
    first_conversion = (
        customer_orders.filter(net & F.col("campaign_id").isNotNull())
        .groupBy("customer_id")
        .agg(_earliest(F.col("order_datetime"), F.col("campaign_id")).alias("first_conv"))
    )

    customer_touches = interactions_df.filter(F.col("customer_id").isNotNull())
    per_interaction = customer_touches.groupBy("customer_id", "interaction_id").agg(
        F.max(F.col("event_type") == "click").alias("is_click"),
        F.max(F.col("event_type") == "conversion").alias("is_conversion"),
        F.sum("ad_cost_thb").alias("cost"),
        F.sum("revenue_thb").alias("revenue"),
    )
    engagement = per_interaction.groupBy("customer_id").agg(
        F.count("interaction_id").alias("total_campaigns_engaged"),
        F.count_if(F.col("is_click")).alias("total_campaigns_clicked"),
        F.count_if(F.col("is_conversion")).alias("total_campaigns_converted"),
        F.sum("cost").alias("cost"),
        F.sum("revenue").alias("revenue"),
    )
    # The earliest time per campaign is hash-aggregated, so that only one row
    # per customer and campaign is left to be sorted.
    first_per_campaign = customer_touches.groupBy("customer_id", "campaign_id").agg(
        F.min("interaction_datetime").alias("first_time")
    )
    first_touch = first_per_campaign.groupBy("customer_id").agg(
        _earliest(F.col("first_time"), F.col("campaign_id")).alias("first_touch")
    )

    out = (
        customers.join(sessions, "customer_id", "left")
        .join(orders, "customer_id", "left")
        .join(first_conversion, "customer_id", "left")
        .join(engagement, "customer_id", "left")
        .join(first_touch, "customer_id", "left")
    )
    return out.select(
        "customer_id", "signup_date", "referral_source", "customer_segment", "is_active",
        "birth_year", "gender", "preferred_device",
        "first_active_datetime", "latest_active_datetime",
        "total_net_orders", "total_gross_orders", "total_spent_thb", "avg_order_value_thb",
        "first_order_datetime", "latest_order_datetime",
        "total_campaigns_engaged", "total_campaigns_clicked", "total_campaigns_converted",
        F.col("first_touch.v").alias("first_campaign_id_engagement"),
        F.col("first_touch.t").alias("first_campaign_datetime_engagement"),
        F.col("first_conv.v").alias("first_campaign_id_converted"),
        F.col("first_conv.t").alias("first_campaign_datetime_converted"),
        F.coalesce(F.col("cost"), F.lit(0.0)).alias("total_campaign_cost_thb"),
        F.coalesce(F.col("revenue"), F.lit(0.0)).alias("total_campaign_revenue_thb"),
    )


ACQUISITION_KEYS = ["campaign_type", "objective", "channel", "platform", "campaign_id"]


def acquisition_grouping_sets() -> list[list[str]]:
    """The fifteen grains: all five keys, and every non-empty subset of
    (type, objective, channel, platform) except (type, channel, platform)."""
    dims = ["campaign_type", "objective", "channel", "platform"]
    subsets = [list(c) for r in range(1, len(dims) + 1) for c in combinations(dims, r)]
    subsets = [s for s in subsets if s != ["campaign_type", "channel", "platform"]]
    return [ACQUISITION_KEYS] + subsets


def customer_acquisition(profile: DataFrame, campaigns: DataFrame, interactions_df: DataFrame) -> DataFrame:
    """Behaviour of customers whose first order was a campaign-attributed net order.

    The touch is the customer's earliest interaction with the converting
    campaign (NULL times last, ties to the smallest interaction id), found by
    a grouped minimum rather than a ranked window. Interactions are
    semi-joined to the cohort first, so only cohort rows are aggregated.
    """
    cohort = profile.filter(
        F.col("first_order_datetime") == F.col("first_campaign_datetime_converted")
    ).select(
        "customer_id",
        F.col("first_campaign_id_converted").alias("campaign_id"),
        F.col("avg_order_value_thb").alias("value"),
        F.col("total_net_orders").alias("orders"),
        days_between(
            F.col("first_order_datetime"),
            F.coalesce(F.col("latest_active_datetime"), F.col("latest_order_datetime")),
        ).alias("retention"),
        seconds_crossed(F.col("first_campaign_datetime_engagement"), F.col("first_order_datetime")).alias("lead"),
    )
    touches = (
        interactions_df.join(cohort.select("customer_id", "campaign_id"), ["customer_id", "campaign_id"], "left_semi")
        .groupBy("customer_id", "campaign_id")
        .agg(F.min(F.struct(
            F.col("interaction_datetime").isNull().alias("no_time"),
            F.col("interaction_datetime").alias("t"),
            F.col("interaction_id").alias("id"),
            F.col("platform").alias("platform"),
            F.col("ad_cost_thb").alias("cost"),
        )).alias("touch"))
    )
    attrs = campaigns.select("campaign_id", "campaign_type", "objective", "channel")
    enriched = (
        cohort.join(attrs, "campaign_id", "left")
        .join(touches, ["customer_id", "campaign_id"], "left")
        .select(
            "customer_id", "campaign_type", "objective", "channel",
            F.col("touch.platform").alias("platform"), "campaign_id",
            "value", "orders", "retention", "lead", F.col("touch.cost").alias("touch_cost"),
        )
    )
    grouped = enriched.groupingSets(acquisition_grouping_sets(), *ACQUISITION_KEYS).agg(
        F.count_distinct("customer_id").alias("cnt_first_time_campaign_customer"),
        F.avg("value").alias("avg_purchase_value_thb"),
        F.avg("orders").alias("avg_repeated_order_after_acquistion"),
        F.avg("retention").alias("avg_customer_retention_day"),
        F.avg("lead").alias("avg_interaction_order_sec"),
        F.sum("touch_cost").alias("total_ad_cost_thb"),
    )
    return grouped.select(
        *[label_all(k) for k in ACQUISITION_KEYS],
        "cnt_first_time_campaign_customer", "avg_purchase_value_thb",
        "avg_repeated_order_after_acquistion", "avg_customer_retention_day",
        "avg_interaction_order_sec", "total_ad_cost_thb",
    )


RETENTION_DAYS = 30


def retargeting_pairs(attributed: DataFrame, campaigns: DataFrame, retention_days: int = RETENTION_DAYS) -> DataFrame:
    """Per (retargeting campaign, customer): return, spend, gap and retention.

    The anchor is the customer's earliest net order attributed to the
    campaign. Later orders are the customer's net orders strictly after it.
    Rather than pairing every anchor with every later order of its customer
    (a busy customer would put all its orders in one task), net orders are
    first summed per (customer, day); suffix sums over those days (bounded by
    the calendar, not by order volume) give the later days, and only the
    anchor's own day is matched row by row.
    """
    net = attributed.filter(F.col("is_net_order") & F.col("customer_id").isNotNull()).select(
        "customer_id", "campaign_id", "order_datetime", "total_amount_thb",
        F.to_date("order_datetime").alias("order_day"),
    )
    retargeting = campaigns.filter(F.col("campaign_type") == "retargeting").select("campaign_id")
    anchors = (
        net.join(retargeting, "campaign_id", "left_semi")
        .groupBy("campaign_id", "customer_id")
        .agg(F.min("order_datetime").alias("anchor_ts"))
        .filter(F.col("anchor_ts").isNotNull())
        .withColumn("anchor_day", F.to_date("anchor_ts"))
    )
    candidates = net.join(anchors.select("customer_id").distinct(), "customer_id", "left_semi")

    daily = candidates.groupBy("customer_id", "order_day").agg(
        F.count(F.lit(1)).alias("day_rows"),
        F.sum("total_amount_thb").alias("day_amount"),
        F.count("total_amount_thb").alias("day_amount_rows"),
        F.min("order_datetime").alias("day_first"),
    )
    later_days = Window.partitionBy("customer_id").orderBy(F.col("order_day").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    suffix = daily.select(
        "customer_id", F.col("order_day").alias("anchor_day"),
        F.sum("day_rows").over(later_days).alias("after_rows"),
        F.sum("day_amount").over(later_days).alias("after_amount"),
        F.sum("day_amount_rows").over(later_days).alias("after_amount_rows"),
        F.min("day_first").over(later_days).alias("after_first"),
    )

    same_day = (
        anchors.join(
            candidates.select("customer_id", F.col("order_day").alias("anchor_day"), "order_datetime", "total_amount_thb"),
            ["customer_id", "anchor_day"],
        )
        .filter(F.col("order_datetime") > F.col("anchor_ts"))
        .groupBy("campaign_id", "customer_id")
        .agg(
            F.count(F.lit(1)).alias("same_rows"),
            F.sum("total_amount_thb").alias("same_amount"),
            F.count("total_amount_thb").alias("same_amount_rows"),
            F.min("order_datetime").alias("same_first"),
        )
    )

    pairs = anchors.join(same_day, ["campaign_id", "customer_id"], "left").join(
        suffix, ["customer_id", "anchor_day"], "left"
    )
    later_rows = F.coalesce(F.col("same_rows"), F.lit(0)) + F.coalesce(F.col("after_rows"), F.lit(0))
    amount_rows = F.coalesce(F.col("same_amount_rows"), F.lit(0)) + F.coalesce(F.col("after_amount_rows"), F.lit(0))
    first_later = F.least(F.col("same_first"), F.col("after_first"))
    gap = F.datediff(F.to_date(first_later), F.col("anchor_day"))
    return pairs.select(
        "campaign_id", "customer_id",
        (later_rows > 0).alias("returned"),
        F.coalesce(gap <= retention_days, F.lit(False)).alias("retained"),
        F.when(amount_rows > 0, F.coalesce(F.col("same_amount"), F.lit(0.0)) + F.coalesce(F.col("after_amount"), F.lit(0.0))).alias("spend"),
        gap.alias("gap"),
    )


def customer_retargeting(attributed: DataFrame, campaigns: DataFrame, retention_days: int = RETENTION_DAYS) -> DataFrame:
    """Return, spend, gap and retention after a retargeted order.

    Rows per (campaign, strategy) for every retargeting campaign, plus one per
    strategy with campaign ``'all'``. In a strategy row a customer anchored in
    two campaigns counts once, but adds spend and gap once per campaign. The
    pairs are computed once and both grains come from one grouping-sets
    aggregation over them; pairs number at most the conversions on
    retargeting campaigns, so the grouping-sets copies stay small.
    """
    pairs = retargeting_pairs(attributed, campaigns, retention_days)
    retargeting = campaigns.filter(F.col("campaign_type") == "retargeting").select("campaign_id", "targeting_strategy")
    rows = retargeting.join(pairs, "campaign_id", "left")
    customer = F.col("customer_id")
    grouped = rows.groupingSets(
        [["campaign_id", "targeting_strategy"], ["targeting_strategy"]], "campaign_id", "targeting_strategy"
    ).agg(
        F.count_distinct(customer).alias("targeted"),
        F.count_distinct(F.when(F.col("returned"), customer)).alias("returned"),
        F.count_distinct(F.when(F.col("retained"), customer)).alias("retained"),
        F.sum("spend").alias("spend"),
        F.avg("gap").alias("gap"),
    )
    targeted = F.col("targeted").cast("double")
    return grouped.select(
        label_all("campaign_id"),
        label_all("targeting_strategy"),
        F.col("targeted").alias("cnt_customers_targeted"),
        F.try_divide(F.col("returned").cast("double"), targeted).alias("ratio_returned_customer"),
        F.col("spend").alias("total_spend_after_retarget_thb"),
        F.col("gap").alias("avg_time_gap_original_return_order_day"),
        F.try_divide(F.col("retained").cast("double"), targeted).alias("ratio_retained_customer"),
    )


def campaign_roas_by_channel(monthly: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Ad cost, net-order revenue and return on ad spend per channel and month.

    Rolls :func:`report_campaign_monthly` up to the campaign's channel;
    campaigns missing from the master table form a NULL channel. ``roas`` is
    revenue divided by ad cost, NULL when the cost is not positive.
    """
    joined = monthly.join(campaigns.select("campaign_id", "channel"), "campaign_id", "left")
    grouped = joined.groupBy("channel", "report_month").agg(
        F.count_distinct("campaign_id").alias("cnt_campaign"),
        F.sum("monthly_cnt_exposure").alias("total_exposure"),
        F.sum("monthly_cnt_conversion").alias("total_conversion"),
        F.sum("monthly_ad_cost_thb").alias("ad_cost_thb"),
        F.sum("monthly_revenue_thb").alias("revenue_thb"),
    )
    return grouped.select(
        "channel", "report_month", "cnt_campaign",
        F.col("total_exposure").cast("long").alias("total_exposure"),
        F.col("total_conversion").cast("long").alias("total_conversion"),
        "ad_cost_thb", "revenue_thb",
        F.when(F.col("ad_cost_thb") > 0, F.col("revenue_thb") / F.col("ad_cost_thb")).alias("roas"),
    )


def acquired_customer_active_days(
    profile: DataFrame, campaigns: DataFrame, sessions: DataFrame, orders: DataFrame
) -> DataFrame:
    """How long the customers acquired by each campaign stay active after their first order.

    Acquired customers are those whose first order was their first attributed
    conversion. Their last activity is the latest start or end of a session or
    the latest order, whatever became of it.
    """
    acquired = profile.filter(F.col("first_order_datetime") == F.col("first_campaign_datetime_converted")).select(
        "customer_id", "first_order_datetime", F.col("first_campaign_id_converted").alias("campaign_id")
    )
    activity = sessions.select("customer_id", F.greatest("session_start", "session_end").alias("at")).unionByName(
        orders.select("customer_id", F.col("order_datetime").alias("at"))
    )
    latest = activity.groupBy("customer_id").agg(F.max("at").alias("latest"))
    days = F.greatest(days_between(F.col("first_order_datetime"), F.col("latest")), F.lit(0)).cast("int")
    per_campaign = (
        acquired.join(latest, "customer_id", "left")
        .groupBy("campaign_id")
        .agg(
            F.count("*").alias("cnt_acquired_customer"),
            F.avg(days).alias("avg_active_day"),
            F.max(days).alias("max_active_day"),
        )
    )
    return per_campaign.join(campaigns.select("campaign_id", "channel"), "campaign_id", "left").select(
        "campaign_id", "channel", "cnt_acquired_customer", "avg_active_day", "max_active_day"
    )


def retargeting_reach(campaigns: DataFrame, interactions_df: DataFrame, orders: DataFrame) -> DataFrame:
    """Previously active customers reached by each retargeting campaign, and how many ordered afterwards.

    A customer was active before if their first completed order precedes the
    first touch, and returned if their last one follows it; no pair of orders
    has to meet.
    """
    own = campaigns.filter(F.col("campaign_type") == "retargeting").select("campaign_id", "targeting_strategy")
    touches = (
        interactions_df.join(own.select("campaign_id"), "campaign_id", "left_semi")
        .groupBy("campaign_id", "customer_id")
        .agg(F.min("interaction_datetime").alias("touched"))
    )
    bought = (
        orders.filter((F.col("order_status") == "completed") & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("order_datetime").alias("first_order"), F.max("order_datetime").alias("last_order"))
    )
    active = F.col("first_order") < F.col("touched")
    reached = (
        touches.join(bought, "customer_id", "left")
        .groupBy("campaign_id")
        .agg(
            F.count("customer_id").alias("reached"),
            F.count_if(active).alias("active"),
            F.count_if(active & (F.col("last_order") > F.col("touched"))).alias("returned"),
        )
    )
    return own.join(reached, "campaign_id", "left").select(
        "campaign_id",
        "targeting_strategy",
        F.coalesce("reached", F.lit(0)).alias("cnt_reached_customer"),
        F.coalesce("active", F.lit(0)).alias("cnt_previously_active_customer"),
        F.coalesce("returned", F.lit(0)).alias("cnt_returned_customer"),
        F.try_divide("returned", "active").alias("ratio_returned_customer"),
    )
