"""Data-quality checks as Spark jobs, and the declared rule suite.

Each ``check_*`` returns the violating rows; an empty result passes. NULL
passes every check except :func:`check_not_null`. The ``*_violation_counts``
functions evaluate the declared rules over a mapping of table name to
DataFrame and return one row per rule. The not-null rules of one table share
one aggregation pass; uniqueness, accepted-values and
relationship rules tag their values with the rule name and run as one shuffle
per kind, so the suite's cost does not grow by a shuffle per rule.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ---------------------------------------------------------------------------
# Single checks
# ---------------------------------------------------------------------------


def check_not_null(df: DataFrame, column: str, id_column: str) -> DataFrame:
    """Rows whose ``column`` is NULL, identified by ``id_column``; repeats kept."""
    return df.filter(F.col(column).isNull()).select(id_column, column)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value of ``column`` carried by two or more rows, with its row count."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .filter(F.col("n_records") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: Sequence[object]) -> DataFrame:
    """Each non-NULL value of ``column`` outside ``values`` (exact match), with its row count."""
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def check_relationship(
    child: DataFrame, column: str, parent: DataFrame, parent_column: str, id_column: str
) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no ``parent_column`` value."""
    keys = parent.select(F.col(parent_column).alias(column)).filter(F.col(column).isNotNull())
    return child.filter(F.col(column).isNotNull()).join(keys, column, "left_anti").select(id_column, column)


def check_range(df: DataFrame, column: str, low: float, high: float, id_column: str) -> DataFrame:
    """Rows whose ``column`` lies outside ``[low, high]``; NULL passes."""
    return df.filter(~F.col(column).between(low, high)).select(id_column, column)


def check_expression(df: DataFrame, condition: str | Column, columns: Sequence[str]) -> DataFrame:
    """Rows where ``condition`` is false; a NULL condition passes."""
    cond = F.expr(condition) if isinstance(condition, str) else condition
    return df.filter(~cond).select(*columns)


# ---------------------------------------------------------------------------
# Declared rules
# ---------------------------------------------------------------------------

# Not-null rules, as (table, column).
NOT_NULL_RULES: list[tuple[str, str]] = [
    ("dim_campaign", "campaign_id"), ("dim_campaign", "is_active"),
    ("interactions", "interaction_id"), ("interactions", "is_new_customer"),
    ("dim_customer", "customer_id"), ("dim_customer", "is_active"),
    ("dim_driver", "driver_id"), ("dim_driver", "is_active"),
    ("driver_incentives", "log_id"), ("driver_incentives", "driver_id"),
    ("dim_restaurant", "restaurant_id"), ("dim_restaurant", "is_active"),
    ("attributed_orders", "order_id"), ("attributed_orders", "is_net_order"),
    ("attributed_orders", "is_late_delivery"),
    ("tickets", "ticket_id"),
    ("campaign_daily", "report_date"), ("campaign_daily", "campaign_id"),
    ("driver_profile", "driver_id"),
    ("zone_heatmap", "delivery_zone"),
    ("report_driver_performance", "driver_id"),
    ("report_zone_heatmap", "delivery_zone"),
]

# Uniqueness rules, as (table, column).
UNIQUE_RULES: list[tuple[str, str]] = [
    ("dim_campaign", "campaign_id"), ("interactions", "interaction_id"),
    ("dim_customer", "customer_id"), ("dim_driver", "driver_id"),
    ("driver_incentives", "log_id"), ("dim_restaurant", "restaurant_id"),
    ("attributed_orders", "order_id"), ("tickets", "ticket_id"),
    ("campaign_daily", "campaign_id"), ("driver_profile", "driver_id"),
    ("report_driver_performance", "driver_id"),
]

# Accepted-values rules, as (table, column, allowed values).
ACCEPTED_VALUES_RULES: list[tuple[str, str, list[object]]] = [
    ("dim_campaign", "campaign_type", ["seasonal", "retargeting", "acquisition", "loyalty"]),
    ("dim_campaign", "objective", ["increase_orders", "boost_new_customers", "reactivate_lapsed"]),
    ("dim_campaign", "channel", ["google", "tiktok", "facebook", "email"]),
    ("dim_campaign", "cost_model", ["cpa", "cpc", "cpv", "cpm"]),
    ("dim_campaign", "targeting_strategy", ["broad", "lookalike", "custom"]),
    ("interactions", "event_type", ["conversion", "click", "impression"]),
    ("interactions", "platform", ["google", "facebook", "tiktok"]),
    ("interactions", "device_type", ["web", "ios", "android"]),
    ("dim_customer", "customer_segment", ["new", "churn_risk", "loyal", "inactive"]),
    ("dim_customer", "gender", [0, 1, 2]),
    ("dim_driver", "region", ["metro", "central", "north", "east", "south"]),
]

# Relationship rules, as (child table, column, parent table, parent column).
RELATIONSHIP_RULES: list[tuple[str, str, str, str]] = [
    ("interactions", "campaign_id", "dim_campaign", "campaign_id"),
    ("interactions", "customer_id", "dim_customer", "customer_id"),
    ("interactions", "session_id", "app_sessions", "session_id"),
    ("interactions", "order_id", "attributed_orders", "order_id"),
    ("attributed_orders", "customer_id", "dim_customer", "customer_id"),
    ("attributed_orders", "restaurant_id", "dim_restaurant", "restaurant_id"),
    ("attributed_orders", "driver_id", "dim_driver", "driver_id"),
    ("attributed_orders", "campaign_id", "dim_campaign", "campaign_id"),
    ("order_milestones", "order_id", "attributed_orders", "order_id"),
    ("tickets", "order_id", "attributed_orders", "order_id"),
    ("tickets", "customer_id", "dim_customer", "customer_id"),
    ("tickets", "driver_id", "dim_driver", "driver_id"),
    ("tickets", "restaurant_id", "dim_restaurant", "restaurant_id"),
]

# Range rules, as (table, column, low, high), bounds inclusive.
RANGE_RULES: list[tuple[str, str, float, float]] = [
    ("dim_driver", "driver_rating", 0, 5),
    ("dim_restaurant", "average_rating", 0, 5),
    ("tickets", "csat_score", 0, 5),
]

# Row-condition rules, as (table, condition).
EXPRESSION_RULES: list[tuple[str, str]] = [
    ("dim_campaign", "budget > 0"),
    ("interactions", "revenue_thb > 0"),
]


def relationship_rule_name(child: str, column: str, parent: str, parent_column: str) -> str:
    return f"{child}.{column} -> {parent}.{parent_column}"


def range_rule_name(table: str, column: str, low: float, high: float) -> str:
    return f"{table}.{column} between {low:g} and {high:g}"


def expression_rule_name(table: str, condition: str) -> str:
    return f"{table}: {condition}"


def _result(rule: str, violations: Column) -> list[Column]:
    return [F.lit(rule).alias("rule"), violations.cast("long").alias("violations")]


def _with_passed(df: DataFrame) -> DataFrame:
    return df.select("rule", "violations", (F.col("violations") == 0).alias("passed"))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def not_null_violation_counts(tables: Mapping[str, DataFrame], rules=NOT_NULL_RULES) -> DataFrame:
    """NULL count per rule; one aggregation pass per table."""
    by_table: dict[str, list[str]] = {}
    for table, column in rules:
        by_table.setdefault(table, []).append(column)
    frames = []
    for table, columns in by_table.items():
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        stacked = F.explode(F.array(*[
            F.struct(F.lit(f"{table}.{c}").alias("rule"), F.col(c).cast("long").alias("violations")) for c in columns
        ])).alias("r")
        frames.append(counts.select(stacked).select("r.rule", "r.violations"))
    return _with_passed(_union(frames))


def _rule_names(tables: Mapping[str, DataFrame], names: list[str]) -> DataFrame:
    """The rule catalogue as a one-column DataFrame, so rules without offenders report 0."""
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame([(n,) for n in names], "rule string")


def _counts_per_rule(
    tables: Mapping[str, DataFrame], names: list[str], found: DataFrame, violations: Column | None = None
) -> DataFrame:
    """Violations per rule, 0 if none; each row of ``found`` stands for ``violations`` of its ``rule``, or for one."""
    per_rule = found.groupBy("rule").agg(F.sum(F.lit(1) if violations is None else violations).alias("n"))
    counted = _rule_names(tables, names).join(per_rule, "rule", "left").select(
        "rule", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("violations")
    )
    return _with_passed(counted)


def _tagged(df: DataFrame, number: int, column: str) -> DataFrame:
    """Non-NULL values of ``column`` as text, tagged with the number of their rule.

    Numbers take a fraction of the memory of rule names, which every value would carry.
    """
    return df.select(F.lit(number).alias("number"), F.col(column).cast("string").alias("value")).filter(
        F.col("value").isNotNull()
    )


def _named(found: DataFrame, names: list[str]) -> DataFrame:
    """Give each row of ``found`` the name of its rule instead of the number."""
    rule = F.get(F.array(*[F.lit(name) for name in names]), F.col("number"))
    return found.groupBy("number").agg(F.sum("violations").alias("violations")).select(rule.alias("rule"), "violations")


def unique_violation_counts(tables: Mapping[str, DataFrame], rules=UNIQUE_RULES) -> DataFrame:
    """Distinct non-NULL values carried by two or more rows, per rule.

    All rules share one aggregation keyed by (rule, value), so the suite
    shuffles each checked column once in a single stage.
    """
    names = [f"{t}.{c}" for t, c in rules]
    values = _union([_tagged(tables[t], i, c) for i, (t, c) in enumerate(rules)])
    repeated = values.groupBy("number", "value").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    found = _named(repeated.select("number", F.lit(1).alias("violations")), names)
    return _counts_per_rule(tables, names, found, F.col("violations"))


def accepted_values_violations(tables: Mapping[str, DataFrame], rules=ACCEPTED_VALUES_RULES) -> DataFrame:
    """Every offending value per rule, written as text, with its row count."""
    offending = _union([
        tables[table].filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .select(F.lit(f"{table}.{column}").alias("rule"), F.col(column).cast("string").alias("value"))
        for table, column, values in rules
    ])
    return offending.groupBy("rule", "value").agg(F.count(F.lit(1)).alias("n_records"))


def _spread(values: DataFrame) -> DataFrame:
    """Deal tagged values to as many tasks as the session has shuffle partitions.

    Tagged ids compress so well that adaptive execution, which merges
    partitions by their compressed size, would give a task gigabytes of them.
    It leaves a fixed number of partitions alone.
    """
    partitions = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return values.repartition(partitions, "number", "value")


def relationship_violation_counts(tables: Mapping[str, DataFrame], rules=RELATIONSHIP_RULES) -> DataFrame:
    """Child rows with a dangling non-NULL key, per rule (repeats counted).

    Child keys and parent keys of every rule are tagged with the rule and
    compared in one anti-join on (rule, key). Child rows are counted per key
    before the join, so a key that many rows share enters it once. Parent keys
    may repeat in an anti-join.
    """
    names = [relationship_rule_name(*r) for r in rules]
    children = _union([_tagged(tables[child], i, col) for i, (child, col, _, _) in enumerate(rules)])
    keys = children.groupBy("number", "value").agg(F.count(F.lit(1)).alias("violations"))
    parents = _union([_tagged(tables[parent], i, pcol) for i, (_, _, parent, pcol) in enumerate(rules)])
    dangling = _named(keys.join(_spread(parents), ["number", "value"], "left_anti"), names)
    return _counts_per_rule(tables, names, dangling, F.col("violations"))


def range_and_expression_violation_counts(
    tables: Mapping[str, DataFrame], range_rules=RANGE_RULES, expression_rules=EXPRESSION_RULES
) -> DataFrame:
    """Rows outside inclusive bounds, or failing a row condition, per rule."""
    frames = [
        tables[t].agg(*_result(range_rule_name(t, c, lo, hi), F.count_if(~F.col(c).between(lo, hi))))
        for t, c, lo, hi in range_rules
    ] + [
        tables[t].agg(*_result(expression_rule_name(t, cond), F.count_if(~F.expr(cond))))
        for t, cond in expression_rules
    ]
    return _with_passed(_union(frames))


def quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """All declared rules with their kind; every rule is evaluated.

    For accepted-values rules the violation count is the number of distinct
    offending values; rules without offenders report 0.
    """
    accepted_counts = _counts_per_rule(
        tables, [f"{t}.{c}" for t, c, _ in ACCEPTED_VALUES_RULES], accepted_values_violations(tables)
    )
    parts = [
        (not_null_violation_counts(tables), "not_null"),
        (unique_violation_counts(tables), "unique"),
        (accepted_counts, "accepted_values"),
        (relationship_violation_counts(tables), "relationships"),
        (range_and_expression_violation_counts(tables, expression_rules=[]), "range"),
        (range_and_expression_violation_counts(tables, range_rules=[]), "expression"),
    ]
    return _union([df.select("rule", F.lit(kind).alias("kind"), "violations", "passed") for df, kind in parts])
