"""Plain-SQL statements of what the models return, over the raw tables.

Each ``<name>.sql`` file beside this module is one query body; the nine
detail views are common table expressions in ``detail_views.sql``. A
statement for a model is its body preceded by the detail views and by the
bodies of the models it reads, so every statement runs on the raw tables
alone. The statements use portable SQL plus a few DuckDB functions
(``date_diff``, ``list``, ``epoch_us``); the tests run them in DuckDB and
compare the results with the Spark models.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent

# Models whose bodies read other models, with the models they read.
READS: dict[str, list[str]] = {
    "customer_acquisition": ["customer_profile"],
    "report_acquisition": ["customer_acquisition"],
    "campaign_roas_by_channel": ["report_campaign_monthly"],
    "report_retargeting": ["customer_retargeting"],
    "report_driver_performance": ["driver_profile"],
    "report_zone_heatmap": ["zone_heatmap"],
    "report_incentive_impact": ["order_economics"],
    "report_complaints_monthly": ["complaints_daily"],
    "report_driver_complaints": ["driver_profile"],
    "report_restaurant_complaints": ["restaurant_profile"],
    "driver_complaints_top50": ["report_driver_complaints"],
    "restaurant_complaints_top50": ["report_restaurant_complaints"],
    "driver_performance_by_vehicle_region": ["driver_profile"],
    "not_null_violation_counts": ["campaign_daily", "report_driver_performance", "report_zone_heatmap"],
    "unique_violation_counts": ["campaign_daily", "report_driver_performance"],
    "run_quality_suite": ["campaign_daily", "report_driver_performance", "report_zone_heatmap"],
    "build_all_tables": [
        "campaign_daily", "campaign_lifetime", "report_acquisition", "report_retargeting",
        "report_zone_heatmap", "report_incentive_impact", "report_complaints_monthly",
        "report_driver_complaints", "report_restaurant_complaints", "report_resolution",
        "report_campaign_monthly", "report_driver_performance",
    ],
}


def body(name: str) -> str:
    """The query body stored in ``<name>.sql``."""
    return (SQL_DIR / f"{name}.sql").read_text()


def _dependencies(name: str, seen: list[str]) -> list[str]:
    for parent in READS.get(name, []):
        if parent not in seen:
            _dependencies(parent, seen)
            seen.append(parent)
    return seen


def statement(name: str) -> str:
    """A complete statement for model ``name`` over the raw tables."""
    ctes = [body("detail_views").strip()]
    for parent in _dependencies(name, []):
        ctes.append(f"{parent} AS (\n{body(parent).strip()}\n)")
    return "WITH " + ",\n".join(ctes) + "\n" + body(name)


def available() -> list[str]:
    """Names of the models that have a statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "detail_views")
