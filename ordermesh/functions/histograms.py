"""Complaint histograms nested in a column, and what the reports read from them.

A histogram is ``array<struct<issue_sub_type: string, cnt_issue_sub_type: bigint>>``
with one element per subtype (a NULL subtype included), sorted by subtype with
NULL first. Its size is bounded by the subtype vocabulary, never by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUBTYPE = "issue_sub_type"
COUNT = "cnt_issue_sub_type"


def complaint_histogram(tickets: DataFrame, entity: str, name: str) -> DataFrame:
    """One row per ``entity`` value: distinct tickets per subtype, as a sorted array.

    ``tickets`` must already be filtered to the complaints that count. Rows
    with a NULL entity are dropped, since they can match no entity.
    """
    per_subtype = (
        tickets.filter(F.col(entity).isNotNull())
        .groupBy(entity, SUBTYPE)
        .agg(F.count_distinct("ticket_id").alias(COUNT))
    )
    return per_subtype.groupBy(entity).agg(
        F.sort_array(F.collect_list(F.struct(F.col(SUBTYPE), F.col(COUNT)))).alias(name)
    )


def histogram_total(histogram: Column) -> Column:
    """Sum of the element counts; NULL for a NULL histogram."""
    return F.aggregate(histogram, F.lit(0).cast("long"), lambda acc, x: acc + x[COUNT])


def histogram_top_subtype(histogram: Column) -> Column:
    """Non-NULL subtype with the highest count, ties to the smallest subtype."""
    named = F.filter(histogram, lambda x: x[SUBTYPE].isNotNull())
    ranked = F.transform(named, lambda x: F.struct((-x[COUNT]).alias("neg_count"), x[SUBTYPE].alias("subtype")))
    return F.array_min(ranked)["subtype"]
