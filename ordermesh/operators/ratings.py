"""Ratings that customers gave to drivers and restaurants, around complaints and incentives."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Who a complaint of each type is about.
COMPLAINT_SIDES = {"driver": "rider", "restaurant": "food"}


def _ratings_of(ratings: DataFrame, entity: str) -> DataFrame:
    """Each rating of a driver or restaurant once; repeated rows are copies."""
    return (
        ratings.filter(F.col(entity).isNotNull() & F.col("rating").isNotNull())
        .select(entity, "rating_id", "rated_at", "rating")
        .distinct()
    )


def rating_change_after_complaint(
    ratings: DataFrame, tickets: DataFrame, drivers: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Mean rating of each driver and restaurant before and after its first complaint.

    Complaints about drivers are tickets of type ``rider``, those about
    restaurants of type ``food``. A rating at the instant of the complaint
    counts as after it. Means are NULL, and so is the change, where no rating
    lies on that side. ``current_rating`` is that of the master table.
    """
    sides = []
    for kind, issue_type in COMPLAINT_SIDES.items():
        entity = f"{kind}_id"
        master = drivers.select(entity, F.col("driver_rating").alias("current_rating")) if kind == "driver" else (
            restaurants.select(entity, F.col("average_rating").alias("current_rating"))
        )
        complaints = (
            tickets.filter((F.col("issue_type") == issue_type) & F.col(entity).isNotNull())
            .groupBy(entity)
            .agg(F.min("opened_datetime").alias("first_complaint_datetime"), F.count_distinct("ticket_id").alias("cnt_complaint"))
        )
        early = F.col("rated_at") < F.col("first_complaint_datetime")
        # Sums are taken per entity, so ratings of a busy restaurant are added up before they move.
        rated = (
            _ratings_of(ratings, entity)
            .join(complaints.select(entity, "first_complaint_datetime"), entity)
            .groupBy(entity)
            .agg(
                F.count_if(early).alias("cnt_rating_before"), F.avg(F.when(early, F.col("rating"))).alias("avg_rating_before"),
                F.count_if(~early).alias("cnt_rating_after"), F.avg(F.when(~early, F.col("rating"))).alias("avg_rating_after"),
            )
        )
        none = F.lit(0).cast("long")
        sides.append(
            complaints.join(rated, entity, "left").join(master, entity, "left").select(
                F.lit(kind).alias("entity_type"), F.col(entity).alias("entity_id"), "first_complaint_datetime", "cnt_complaint",
                F.coalesce("cnt_rating_before", none).alias("cnt_rating_before"), "avg_rating_before",
                F.coalesce("cnt_rating_after", none).alias("cnt_rating_after"), "avg_rating_after",
                (F.col("avg_rating_after") - F.col("avg_rating_before")).alias("rating_change"), "current_rating",
            )
        )
    return sides[0].unionByName(sides[1])


def incentive_driver_feedback(incentive_logs: DataFrame, ratings: DataFrame) -> DataFrame:
    """Ratings of drivers on days of an incentive program against their days without any.

    Only drivers with ratings of both kinds count, each with equal weight. A
    rating on a day with two programs counts in both; a missing program is a
    group of its own.
    """
    days = incentive_logs.filter(F.col("driver_id").isNotNull()).groupBy("driver_id", F.col("applied_date").alias("day")).agg(
        F.collect_set(F.struct(F.col("incentive_program").alias("program"))).alias("programs")
    )
    rated = _ratings_of(ratings, "driver_id").withColumn("day", F.to_date("rated_at"))
    # One row per driver and day before the programs are known: (driver, day) rarely has many ratings.
    per_day = rated.groupBy("driver_id", "day").agg(F.count("rating").alias("n"), F.sum("rating").alias("total"))
    marked = per_day.join(days, ["driver_id", "day"], "left")
    other = marked.filter(F.col("programs").isNull()).groupBy("driver_id").agg((F.sum("total") / F.sum("n")).alias("other"))
    own = (
        marked.select("driver_id", "n", "total", F.inline("programs"))
        .groupBy("driver_id", "program")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    )
    return (
        own.join(other, "driver_id")
        .groupBy(F.col("program").alias("incentive_program"))
        .agg(
            F.count(F.lit(1)).alias("cnt_driver"), F.sum("n").alias("cnt_incentive_rating"),
            F.avg(F.col("total") / F.col("n")).alias("avg_rating_incentive"), F.avg("other").alias("avg_rating_other"),
        )
    )
