"""The thirty models in dependency order, and full or single rebuilds.

Nine detail models are views, published by name and evaluated on read; the
calendar, ten summaries and ten reports are tables, each replaced whole on
every build. A table's builder reads its table parents from the store as they
currently stand, so rebuilding one model never recomputes its parents.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import dimensions, fleet, marketing, support
from .context import DETAIL_VIEWS, BuildContext

VIEW = "view"
TABLE = "table"


@dataclass(frozen=True)
class Model:
    name: str
    materialization: str
    table_parents: tuple[str, ...]
    build: Callable[[BuildContext], DataFrame]


def _view(name: str) -> Model:
    return Model(name, VIEW, (), lambda ctx: ctx.view(name))


def _table(name: str, build: Callable[[BuildContext], DataFrame], *parents: str) -> Model:
    return Model(name, TABLE, tuple(parents), build)


MODELS: list[Model] = [
    *[_view(name) for name in DETAIL_VIEWS],
    _table("dim_date", lambda ctx: dimensions.dim_date(ctx.spark)),
    _table("campaign_daily", lambda ctx: marketing.campaign_daily(
        ctx.table("dim_date"), ctx.dim_campaign, ctx.interactions, ctx.attributed_orders,
        rows=ctx.funnel_rows), "dim_date"),
    _table("campaign_lifetime", lambda ctx: marketing.campaign_lifetime(
        ctx.dim_campaign, ctx.interactions, ctx.attributed_orders, rows=ctx.funnel_rows)),
    _table("customer_profile", lambda ctx: marketing.customer_profile(
        ctx.dim_customer, ctx.sources.app_sessions, ctx.attributed_orders, ctx.interactions)),
    _table("customer_acquisition", lambda ctx: marketing.customer_acquisition(
        ctx.table("customer_profile"), ctx.dim_campaign, ctx.interactions), "customer_profile"),
    _table("customer_retargeting", lambda ctx: marketing.customer_retargeting(
        ctx.attributed_orders, ctx.dim_campaign)),
    _table("driver_profile", lambda ctx: fleet.driver_profile(
        ctx.dim_driver, ctx.attributed_orders, ctx.order_milestones, ctx.tickets)),
    _table("zone_heatmap", lambda ctx: fleet.zone_heatmap(
        ctx.attributed_orders, ctx.order_milestones, ctx.dim_restaurant, ctx.tickets, ctx.dim_driver)),
    _table("order_economics", lambda ctx: fleet.order_economics(
        ctx.attributed_orders, ctx.interactions, ctx.driver_incentives, ctx.tickets)),
    _table("restaurant_profile", lambda ctx: support.restaurant_profile(
        ctx.dim_restaurant, ctx.attributed_orders, ctx.tickets)),
    _table("complaints_daily", lambda ctx: support.complaints_daily(ctx.tickets)),
    _table("report_campaign_monthly", lambda ctx: marketing.report_campaign_monthly(
        ctx.interactions, ctx.attributed_orders, rows=ctx.funnel_rows)),
    _table("report_acquisition", lambda ctx: ctx.table("customer_acquisition"), "customer_acquisition"),
    _table("report_retargeting", lambda ctx: ctx.table("customer_retargeting"), "customer_retargeting"),
    _table("report_driver_performance", lambda ctx: ctx.table("driver_profile"), "driver_profile"),
    _table("report_zone_heatmap", lambda ctx: ctx.table("zone_heatmap"), "zone_heatmap"),
    _table("report_incentive_impact", lambda ctx: fleet.report_incentive_impact(
        ctx.table("order_economics"), ctx.attributed_orders), "order_economics"),
    _table("report_complaints_monthly", lambda ctx: support.report_complaints_monthly(
        ctx.table("complaints_daily")), "complaints_daily"),
    _table("report_driver_complaints", lambda ctx: support.report_driver_complaints(
        ctx.table("driver_profile")), "driver_profile"),
    _table("report_restaurant_complaints", lambda ctx: support.report_restaurant_complaints(
        ctx.table("restaurant_profile")), "restaurant_profile"),
    _table("report_resolution", lambda ctx: support.report_resolution(ctx.tickets)),
]

MODELS_BY_NAME: dict[str, Model] = {m.name: m for m in MODELS}


def build_table(ctx: BuildContext, name: str) -> DataFrame:
    """Build table model ``name`` from its stored parents and replace it."""
    model = MODELS_BY_NAME[name]
    if model.materialization != TABLE:
        raise ValueError(f"{name} is a view, not a stored table")
    return ctx.write(model.build(ctx), name)


def ensure_tables(ctx: BuildContext, names: list[str] | tuple[str, ...]) -> None:
    """Build, parents first, each named table that is not yet stored."""
    for name in names:
        model = MODELS_BY_NAME[name]
        ensure_tables(ctx, model.table_parents)
        if not ctx.store.exists(name):
            build_table(ctx, name)


# Tables built at once in a full build, as Spark jobs submitted from separate
# threads; each still spreads over the whole cluster.
DEFAULT_THREADS = 4


def _with_parents(names: list[str] | tuple[str, ...]) -> list[str]:
    """The named tables and every table parent they read, parents first."""
    ordered: list[str] = []

    def visit(name: str) -> None:
        if name in ordered:
            return
        for parent in MODELS_BY_NAME[name].table_parents:
            visit(parent)
        ordered.append(name)

    for name in names:
        visit(name)
    return ordered


def dependency_levels(names: list[str]) -> list[list[str]]:
    """Group tables into levels whose members read only tables of earlier levels."""
    levels: list[list[str]] = []
    placed: set[str] = set()
    pending = list(names)
    while pending:
        ready = [n for n in pending if all(p in placed or p not in names for p in MODELS_BY_NAME[n].table_parents)]
        levels.append(ready)
        placed.update(ready)
        pending = [n for n in pending if n not in placed]
    return levels


def rebuild_tables(ctx: BuildContext, names: list[str] | tuple[str, ...], threads: int = DEFAULT_THREADS) -> None:
    """Rebuild the named tables and every table parent they read, parents first.

    Tables of one dependency level are independent, so up to ``threads`` of
    them run as concurrent Spark jobs.
    """
    for level in dependency_levels(_with_parents(names)):
        if threads <= 1 or len(level) == 1:
            for name in level:
                build_table(ctx, name)
            continue
        with ThreadPoolExecutor(max_workers=min(threads, len(level))) as pool:
            list(pool.map(lambda name: build_table(ctx, name), level))


def _row_count(name: str, materialization: str, df: DataFrame) -> DataFrame:
    return df.agg(
        F.lit(name).alias("model_name"),
        F.lit(materialization).alias("materialization"),
        F.count(F.lit(1)).alias("row_count"),
    )


def build_all(ctx: BuildContext, threads: int = DEFAULT_THREADS) -> DataFrame:
    """Build every model in dependency order; one row per model with its row count.

    The attribution join, milestone pivot and weighted interactions are
    written to the scratch folder first and shared by every summary. Tables
    of one dependency level are built as concurrent jobs (``threads`` at a
    time). Each table is replaced whole, so a rerun after an interrupted
    build yields the same tables.
    """
    ctx.materialize_details(funnel=True)
    ctx.publish_views()
    rebuild_tables(ctx, [m.name for m in MODELS if m.materialization == TABLE], threads)
    counts = []
    for model in MODELS:
        if model.materialization == VIEW:
            df = ctx.view(model.name)
        else:
            df = ctx.table(model.name)
            ctx.store.publish_view(df, model.name)
        counts.append(_row_count(model.name, model.materialization, df))
    return reduce(DataFrame.unionByName, counts)


def build_one(ctx: BuildContext, name: str) -> DataFrame:
    """Rebuild model ``name`` from its parents as stored; other tables are untouched.

    Parent tables that were never stored are built first. Returns one row
    with the model's name, materialization and row count.
    """
    model = MODELS_BY_NAME[name]
    if model.materialization == VIEW:
        ctx.store.publish_view(ctx.view_definition(name), name)
        return _row_count(name, VIEW, ctx.view_definition(name))
    ensure_tables(ctx, model.table_parents)
    return _row_count(name, TABLE, build_table(ctx, name))
