"""One build context: raw sources, detail views and the table store.

Detail views are defined once per context and shared by every model built
from it, so a job that needs ``attributed_orders`` three times plans it from
one definition. :meth:`BuildContext.materialize_details` writes the two
expensive views (the attribution join and the status-log pivot), and on
request the weighted interactions the funnels share, to the scratch folder and
serves later reads from there, which cuts their lineage and keeps them from
being recomputed by every table of a full build.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators import dimensions, facts, marketing
from ..sources import Sources, TableStore, default_store, new_build, scratch_root

DETAIL_VIEWS = [
    "dim_campaign", "dim_customer", "dim_driver", "dim_restaurant",
    "interactions", "attributed_orders", "order_milestones", "driver_incentives", "tickets",
]


class BuildContext:
    """Sources of one location and the store its tables are written to."""

    def __init__(self, spark: SparkSession, sources: Sources, store: TableStore):
        self.spark = spark
        self.sources = sources
        self.store = store
        self._materialized: dict[str, DataFrame] = {}

    @classmethod
    def for_location(cls, spark: SparkSession, location: str, store: TableStore | None = None) -> "BuildContext":
        return cls(spark, Sources(spark, location), store or default_store(spark, location))

    # -- detail views -------------------------------------------------------

    @cached_property
    def dim_campaign(self) -> DataFrame:
        return dimensions.dim_campaign(self.sources.campaign_master)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dimensions.dim_customer(self.sources.customers_master)

    @cached_property
    def dim_driver(self) -> DataFrame:
        return dimensions.dim_driver(self.sources.drivers_master)

    @cached_property
    def dim_restaurant(self) -> DataFrame:
        return dimensions.dim_restaurant(self.sources.restaurants_master)

    @cached_property
    def interactions(self) -> DataFrame:
        return facts.interactions(self.sources.campaign_interactions)

    @property
    def attributed_orders(self) -> DataFrame:
        if "attributed_orders" in self._materialized:
            return self._materialized["attributed_orders"]
        return self._attributed_orders_view

    @cached_property
    def _attributed_orders_view(self) -> DataFrame:
        return facts.attributed_orders(self.sources.order_transactions, self.interactions)

    @property
    def order_milestones(self) -> DataFrame:
        if "order_milestones" in self._materialized:
            return self._materialized["order_milestones"]
        return self._order_milestones_view

    @cached_property
    def _order_milestones_view(self) -> DataFrame:
        return facts.order_milestones(self.sources.order_status_logs)

    @property
    def funnel_rows(self) -> DataFrame:
        """Interactions with their attributed-order match weights, for the funnels."""
        if "funnel_rows" in self._materialized:
            return self._materialized["funnel_rows"]
        return marketing.funnel_rows(self.interactions, self.attributed_orders)

    @cached_property
    def driver_incentives(self) -> DataFrame:
        return facts.driver_incentives(self.sources.driver_incentive_logs)

    @cached_property
    def tickets(self) -> DataFrame:
        return facts.tickets(self.sources.support_tickets)

    def view(self, name: str) -> DataFrame:
        if name not in DETAIL_VIEWS:
            raise KeyError(f"{name} is not a detail view")
        return getattr(self, name)

    def view_definition(self, name: str) -> DataFrame:
        """The view as defined over the sources, never a materialized copy."""
        if name == "attributed_orders":
            return self._attributed_orders_view
        if name == "order_milestones":
            return self._order_milestones_view
        return self.view(name)

    def publish_views(self) -> None:
        """Publish the nine detail views by name for SQL."""
        for name in DETAIL_VIEWS:
            self.store.publish_view(self.view_definition(name), name)

    def materialize_details(self, funnel: bool = False) -> None:
        """Write the attribution join and milestone pivot once, then read them back.

        With ``funnel``, also the interactions weighted by attributed orders,
        which the daily, lifetime and monthly funnels share.
        """
        root = f"{scratch_root(self.spark, self.store)}/{new_build()}"
        for name in ("attributed_orders", "order_milestones") + (("funnel_rows",) if funnel else ()):
            path = f"{root}/{name}"
            df = self.funnel_rows if name == "funnel_rows" else self.view_definition(name)
            df.write.parquet(path)
            self._materialized[name] = self.spark.read.parquet(path)

    # -- stored tables ------------------------------------------------------

    def table(self, name: str) -> DataFrame:
        """A stored table as it currently stands."""
        return self.store.read(name)

    def write(self, df: DataFrame, name: str) -> DataFrame:
        return self.store.write(df, name)
