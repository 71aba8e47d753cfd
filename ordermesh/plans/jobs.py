"""Jobs over one source location: ``job(spark, location) -> DataFrame``.

Each job reads the raw tables under ``location``, runs one model or report
and returns its result lazily. Jobs whose model is a stored table write it to
the location's table store first (as its newest build) and return the stored
table. Parents are read as they are stored; only missing ones are built.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import streaming
from ..operators import attribution, fleet, marketing, quality, ratings, support, ticket_backlog
from ..sources import ALL_SOURCES, Sources, TableStore, default_store, read_source, stream_source_path
from . import catalog
from .context import BuildContext


def context(spark: SparkSession, location: str, store: TableStore | None = None) -> BuildContext:
    return BuildContext.for_location(spark, location, store)


def _stored(spark: SparkSession, location: str, name: str) -> DataFrame:
    ctx = context(spark, location)
    catalog.ensure_tables(ctx, catalog.MODELS_BY_NAME[name].table_parents)
    return catalog.build_table(ctx, name)


# -- sources, build and SQL ----------------------------------------------------

def ingest_sources(spark: SparkSession, location: str, store: TableStore | None = None) -> DataFrame:
    """Validate and store a typed copy of every raw table; rows read per table.

    A missing or mistyped column fails the job with a message naming the
    table and column. Rows are stored unchanged.
    """
    store = store or default_store(spark, location)
    counts = []
    valid = {name: read_source(spark, location, name) for name in ALL_SOURCES}
    for name, source in valid.items():
        stored = store.write(source, f"sources/{name}")
        counts.append(stored.agg(F.lit(name).alias("source_name"), F.count(F.lit(1)).alias("row_count")))
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


def build_all_tables(spark: SparkSession, location: str) -> DataFrame:
    """Build all thirty models; one row per model with materialization and rows."""
    return catalog.build_all(context(spark, location))


def build_one_table(spark: SparkSession, location: str, name: str = "customer_acquisition") -> DataFrame:
    """Rebuild one model from its parents as stored, building missing parents first."""
    return catalog.build_one(context(spark, location), name)


# An example statement over the published views, kept beside this module.
EXAMPLE_ADHOC_SQL = (Path(__file__).parent / "adhoc_example.sql").read_text()


def adhoc_query(spark: SparkSession, location: str, statement: str = EXAMPLE_ADHOC_SQL) -> DataFrame:
    """Run ``statement`` over the nine published views and every stored table."""
    ctx = context(spark, location)
    ctx.publish_views()
    for model in catalog.MODELS:
        if model.materialization == catalog.TABLE and ctx.store.exists(model.name):
            ctx.store.publish_stored(model.name)
    return ctx.store.sql(statement)


# -- detail views --------------------------------------------------------------

def dim_campaign(spark: SparkSession, location: str) -> DataFrame:
    return context(spark, location).dim_campaign


def dim_customer(spark: SparkSession, location: str) -> DataFrame:
    return context(spark, location).dim_customer


def dim_driver(spark: SparkSession, location: str) -> DataFrame:
    return context(spark, location).dim_driver


def dim_restaurant(spark: SparkSession, location: str) -> DataFrame:
    return context(spark, location).dim_restaurant


def interactions(spark: SparkSession, location: str) -> DataFrame:
    return context(spark, location).interactions


def attributed_orders(spark: SparkSession, location: str) -> DataFrame:
    return context(spark, location).attributed_orders


def order_milestones(spark: SparkSession, location: str) -> DataFrame:
    return context(spark, location).order_milestones


def driver_incentives(spark: SparkSession, location: str) -> DataFrame:
    return context(spark, location).driver_incentives


def tickets(spark: SparkSession, location: str) -> DataFrame:
    return context(spark, location).tickets


# -- marketing -----------------------------------------------------------------

def campaign_daily(spark: SparkSession, location: str) -> DataFrame:
    return _stored(spark, location, "campaign_daily")


def campaign_lifetime(spark: SparkSession, location: str) -> DataFrame:
    return _stored(spark, location, "campaign_lifetime")


def customer_profile(spark: SparkSession, location: str) -> DataFrame:
    return _stored(spark, location, "customer_profile")


def customer_acquisition(spark: SparkSession, location: str) -> DataFrame:
    return _stored(spark, location, "customer_acquisition")


def customer_retargeting(spark: SparkSession, location: str) -> DataFrame:
    return _stored(spark, location, "customer_retargeting")


def report_campaign_monthly(spark: SparkSession, location: str) -> DataFrame:
    return _stored(spark, location, "report_campaign_monthly")


def report_acquisition(spark: SparkSession, location: str) -> DataFrame:
    return _stored(spark, location, "report_acquisition")


def report_retargeting(spark: SparkSession, location: str) -> DataFrame:
    return _stored(spark, location, "report_retargeting")


def campaign_lifetime_approx(spark: SparkSession, location: str) -> DataFrame:
    ctx = context(spark, location)
    return marketing.campaign_lifetime_approx(ctx.dim_campaign, ctx.interactions, ctx.attributed_orders)


def campaign_daily_reach_approx(spark: SparkSession, location: str) -> DataFrame:
    return marketing.campaign_daily_reach_approx(context(spark, location).interactions)


def campaign_budget_utilization(spark: SparkSession, location: str) -> DataFrame:
    src = Sources(spark, location)
    return marketing.campaign_budget_utilization(src.campaign_master, context(spark, location).interactions)


def campaign_roas_by_channel(spark: SparkSession, location: str) -> DataFrame:
    ctx = context(spark, location)
    catalog.rebuild_tables(ctx, ["report_campaign_monthly"])
    return marketing.campaign_roas_by_channel(ctx.table("report_campaign_monthly"), ctx.dim_campaign)


def orders_with_multiple_conversions(spark: SparkSession, location: str) -> DataFrame:
    return marketing.orders_with_multiple_conversions(context(spark, location).interactions)


# -- fleet -----------------------------------------------------------------------

def driver_profile(spark: SparkSession, location: str) -> DataFrame:
    return _stored(spark, location, "driver_profile")


def zone_heatmap(spark: SparkSession, location: str) -> DataFrame:
    return _stored(spark, location, "zone_heatmap")


def order_economics(spark: SparkSession, location: str) -> DataFrame:
    return _stored(spark, location, "order_economics")


def report_driver_performance(spark: SparkSession, location: str) -> DataFrame:
    return _stored(spark, location, "report_driver_performance")


def report_zone_heatmap(spark: SparkSession, location: str) -> DataFrame:
    return _stored(spark, location, "report_zone_heatmap")


def report_incentive_impact(spark: SparkSession, location: str) -> DataFrame:
    return _stored(spark, location, "report_incentive_impact")


def restaurant_profile(spark: SparkSession, location: str) -> DataFrame:
    return _stored(spark, location, "restaurant_profile")


def driver_performance_by_vehicle_region(spark: SparkSession, location: str) -> DataFrame:
    return fleet.driver_performance_by_vehicle_region(_stored(spark, location, "driver_profile"))


def incentive_impact_baseline(spark: SparkSession, location: str) -> DataFrame:
    ctx = context(spark, location)
    return fleet.incentive_impact_baseline(ctx.attributed_orders, ctx.driver_incentives)


def driver_incentive_roi(spark: SparkSession, location: str) -> DataFrame:
    ctx = context(spark, location)
    return fleet.driver_incentive_roi(ctx.attributed_orders, ctx.driver_incentives)


def incentive_participation(spark: SparkSession, location: str) -> DataFrame:
    return fleet.incentive_participation(context(spark, location).driver_incentives)


def driver_bonus_paid(spark: SparkSession, location: str) -> DataFrame:
    return fleet.driver_bonus_paid(context(spark, location).driver_incentives)


def zone_delivery_speed(spark: SparkSession, location: str) -> DataFrame:
    ctx = context(spark, location)
    return fleet.zone_delivery_speed(ctx.attributed_orders, ctx.order_milestones)


def delivery_time_quantiles_by_zone(spark: SparkSession, location: str) -> DataFrame:
    ctx = context(spark, location)
    return fleet.delivery_time_quantiles_by_zone(ctx.attributed_orders, ctx.order_milestones)


def order_economics_per_order(spark: SparkSession, location: str) -> DataFrame:
    ctx = context(spark, location)
    return fleet.order_economics_per_order(
        ctx.sources.order_transactions, ctx.interactions, ctx.driver_incentives, ctx.tickets
    )


# -- customer service ----------------------------------------------------------

def complaints_daily(spark: SparkSession, location: str) -> DataFrame:
    return _stored(spark, location, "complaints_daily")


def report_complaints_monthly(spark: SparkSession, location: str) -> DataFrame:
    return _stored(spark, location, "report_complaints_monthly")


def _ranked(df: DataFrame, entity: str) -> DataFrame:
    return df.orderBy(F.col("total_complainted").desc(), F.col(entity).asc())


def report_driver_complaints(spark: SparkSession, location: str) -> DataFrame:
    return _ranked(_stored(spark, location, "report_driver_complaints"), "driver_id")


def report_restaurant_complaints(spark: SparkSession, location: str) -> DataFrame:
    return _ranked(_stored(spark, location, "report_restaurant_complaints"), "restaurant_id")


def report_resolution(spark: SparkSession, location: str) -> DataFrame:
    return _stored(spark, location, "report_resolution")


def driver_complaints_top50(spark: SparkSession, location: str) -> DataFrame:
    return support.report_driver_complaints(_stored(spark, location, "driver_profile"), top_n=50)


def restaurant_complaints_top50(spark: SparkSession, location: str) -> DataFrame:
    return support.report_restaurant_complaints(_stored(spark, location, "restaurant_profile"), top_n=50)


def restaurant_compensation(spark: SparkSession, location: str) -> DataFrame:
    return support.restaurant_compensation(context(spark, location).tickets)


def driver_complaint_resolution(spark: SparkSession, location: str) -> DataFrame:
    return support.driver_complaint_resolution(context(spark, location).tickets)


def repeat_order_after_complaint(spark: SparkSession, location: str) -> DataFrame:
    ctx = context(spark, location)
    return support.repeat_order_after_complaint(ctx.tickets, ctx.attributed_orders)


def restaurant_complaint_resolution(spark: SparkSession, location: str) -> DataFrame:
    return support.restaurant_complaint_resolution(context(spark, location).tickets)


def zone_on_time_delivery(spark: SparkSession, location: str) -> DataFrame:
    src = Sources(spark, location)
    return fleet.zone_on_time_delivery(src.order_transactions, src.restaurants_master)


def acquired_customer_active_days(spark: SparkSession, location: str) -> DataFrame:
    ctx = context(spark, location)
    catalog.ensure_tables(ctx, ["customer_profile"])
    return marketing.acquired_customer_active_days(
        ctx.table("customer_profile"), ctx.sources.campaign_master, ctx.sources.app_sessions,
        ctx.sources.order_transactions,
    )


def retargeting_reach(spark: SparkSession, location: str) -> DataFrame:
    src = Sources(spark, location)
    return marketing.retargeting_reach(src.campaign_master, src.campaign_interactions, src.order_transactions)


def multi_touch_attribution(spark: SparkSession, location: str) -> DataFrame:
    src = Sources(spark, location)
    return attribution.multi_touch_attribution(src.order_transactions, src.campaign_interactions)


def customer_cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    return attribution.customer_cohort_retention(Sources(spark, location).order_transactions)


def ticket_status_daily(spark: SparkSession, location: str) -> DataFrame:
    return ticket_backlog.ticket_status_daily(Sources(spark, location).support_ticket_status_logs)


def rating_change_after_complaint(spark: SparkSession, location: str) -> DataFrame:
    src = Sources(spark, location)
    return ratings.rating_change_after_complaint(
        src.rating_history, src.support_tickets, src.drivers_master, src.restaurants_master
    )


def incentive_driver_feedback(spark: SparkSession, location: str) -> DataFrame:
    src = Sources(spark, location)
    return ratings.incentive_driver_feedback(src.driver_incentive_logs, src.rating_history)


# -- data quality ----------------------------------------------------------------

# Stored summaries that declared rules read.
CHECKED_SUMMARIES = ["campaign_daily", "driver_profile", "zone_heatmap", "report_driver_performance", "report_zone_heatmap"]


def quality_tables(ctx: BuildContext, summaries: list[str] | None = None) -> dict[str, DataFrame]:
    """Detail views plus the named stored summaries, keyed by model name."""
    tables = {name: ctx.view(name) for name in (
        "dim_campaign", "dim_customer", "dim_driver", "dim_restaurant", "interactions",
        "attributed_orders", "order_milestones", "driver_incentives", "tickets",
    )}
    tables["app_sessions"] = ctx.sources.app_sessions
    for name in summaries or []:
        tables[name] = ctx.table(name)
    return tables


def _quality_context(spark: SparkSession, location: str, summaries: list[str]) -> dict[str, DataFrame]:
    ctx = context(spark, location)
    ctx.materialize_details()
    catalog.ensure_tables(ctx, summaries)
    return quality_tables(ctx, summaries)


def check_not_null(spark: SparkSession, location: str) -> DataFrame:
    return quality.check_not_null(context(spark, location).attributed_orders, "is_late_delivery", "order_id")


def check_unique(spark: SparkSession, location: str) -> DataFrame:
    return quality.check_unique(context(spark, location).attributed_orders, "order_id")


def check_accepted_values(spark: SparkSession, location: str) -> DataFrame:
    return quality.check_accepted_values(
        context(spark, location).dim_customer, "customer_segment", ["new", "churn_risk", "loyal", "inactive"]
    )


def check_relationship(spark: SparkSession, location: str) -> DataFrame:
    ctx = context(spark, location)
    return quality.check_relationship(ctx.interactions, "campaign_id", ctx.dim_campaign, "campaign_id", "interaction_id")


def check_range(spark: SparkSession, location: str) -> DataFrame:
    return quality.check_range(context(spark, location).dim_driver, "driver_rating", 0, 5, "driver_id")


def check_expression(spark: SparkSession, location: str) -> DataFrame:
    return quality.check_expression(context(spark, location).dim_campaign, "budget > 0", ["campaign_id", "budget"])


def not_null_violation_counts(spark: SparkSession, location: str) -> DataFrame:
    return quality.not_null_violation_counts(_quality_context(spark, location, CHECKED_SUMMARIES))


def unique_violation_counts(spark: SparkSession, location: str) -> DataFrame:
    return quality.unique_violation_counts(
        _quality_context(spark, location, ["campaign_daily", "driver_profile", "report_driver_performance"])
    )


def accepted_values_violations(spark: SparkSession, location: str) -> DataFrame:
    return quality.accepted_values_violations(quality_tables(context(spark, location)))


def relationship_violation_counts(spark: SparkSession, location: str) -> DataFrame:
    ctx = context(spark, location)
    ctx.materialize_details()
    return quality.relationship_violation_counts(quality_tables(ctx))


def range_and_expression_violation_counts(spark: SparkSession, location: str) -> DataFrame:
    return quality.range_and_expression_violation_counts(quality_tables(context(spark, location)))


def run_quality_suite(spark: SparkSession, location: str) -> DataFrame:
    return quality.quality_report(_quality_context(spark, location, CHECKED_SUMMARIES))


# -- streams -------------------------------------------------------------------

def _stream_folder(spark: SparkSession, location: str, name: str) -> str:
    return f"{default_store(spark, location).root}/streams/{name}"


def order_milestones_stream(spark: SparkSession, location: str) -> DataFrame:
    """Stream the status log into per-order milestones; return the current table."""
    folder = _stream_folder(spark, location, "order_milestones")
    streaming.order_milestones_stream(
        spark, stream_source_path(location, "order_status_logs"), f"{folder}/runs", f"{folder}/_progress"
    )
    return streaming.current_order_milestones(spark, f"{folder}/runs")


def complaints_daily_stream(spark: SparkSession, location: str) -> DataFrame:
    """Stream tickets into the daily complaint summary; return the current table."""
    folder = _stream_folder(spark, location, "complaints_daily")
    streaming.complaints_daily_stream(
        spark, stream_source_path(location, "support_tickets"), folder, f"{folder}/_checkpoint"
    )
    return streaming.current_complaints_daily(spark, folder)


def campaign_monthly_stream(spark: SparkSession, location: str) -> DataFrame:
    """Stream interactions into the monthly campaign funnel; return the current table."""
    folder = _stream_folder(spark, location, "campaign_monthly")
    streaming.campaign_monthly_stream(
        spark,
        stream_source_path(location, "campaign_interactions"),
        Sources(spark, location).order_transactions,
        folder,
        f"{folder}/_checkpoint",
    )
    return streaming.current_campaign_monthly(spark, folder)
