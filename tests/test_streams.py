"""Streams survive a stop between arrivals and end equal to the batch models.

Each test splits one raw table of the smallest folder into several Parquet
files (late rows included, in file order), lets the stream consume some of
them, stops, delivers the rest and restarts from the same checkpoint.
"""

from __future__ import annotations

import datetime as dt
import shutil
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from ordermesh import streaming
from ordermesh.operators import facts, marketing, support
from ordermesh.sources import read_source
from ordermesh.sources.schemas import SOURCE_SCHEMAS
from ordermesh.streaming.milestones import run_place
from tests.compare import assert_same_rows


def _split(spark, location, table, parts, folder):
    """Write ``table`` as ``parts`` Parquet files, each one Spark partition of the table."""
    df = read_source(spark, location, table)
    staged = folder / "staged"
    df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts))).repartition(parts, "_part").drop("_part") \
        .write.mode("overwrite").parquet(str(staged))
    return sorted(staged.glob("part-*.parquet"))


def _deliver(files, inbox):
    inbox.mkdir(exist_ok=True)
    for f in files:
        shutil.copy(f, inbox / f.name)


def _same(a, b):
    assert_same_rows(a.columns, a.collect(), b.columns, b.collect())


def _batches(ckpt):
    return len([f for f in (Path(ckpt) / "commits").iterdir() if f.name.isdigit()])


def test_milestones_stream_restart(spark, data_root):
    location = str(data_root / "sf0.001")
    work = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    files = _split(spark, location, "order_status_logs", 16, work)
    inbox, sink, ckpt = work / "inbox", str(work / "sink"), str(work / "ckpt")
    _deliver(files[:5], inbox)
    streaming.order_milestones_stream(spark, str(inbox), sink, ckpt, bytes_per_batch=1)
    _deliver(files[5:], inbox)
    streaming.order_milestones_stream(spark, str(inbox), sink, ckpt, bytes_per_batch=1)
    streaming.order_milestones_stream(spark, str(inbox), sink, ckpt, bytes_per_batch=1)
    # The eighth batch merged the first seven, and later ones wrote over some of those.
    assert 8 < _batches(ckpt) == len(files) < 16
    assert len(list((work / "sink").glob("level=*/slot=*"))) == 8
    assert not (work / "ckpt" / "state").exists()
    expected = facts.order_milestones(read_source(spark, location, "order_status_logs"))
    _same(streaming.current_order_milestones(spark, sink), expected)


def test_complaints_stream_restart(spark, data_root):
    location = str(data_root / "sf0.001")
    work = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    files = _split(spark, location, "support_tickets", 3, work)
    inbox, sink, ckpt = work / "inbox", str(work / "sink"), str(work / "ckpt")
    _deliver(files[:1], inbox)
    streaming.complaints_daily_stream(spark, str(inbox), sink, ckpt)
    _deliver(files[1:], inbox)
    streaming.complaints_daily_stream(spark, str(inbox), sink, ckpt)
    # Small files share a batch.
    assert _batches(ckpt) == 2
    expected = support.complaints_daily(facts.tickets(read_source(spark, location, "support_tickets")))
    _same(streaming.current_complaints_daily(spark, sink), expected)


def test_campaign_monthly_stream_restart(spark, data_root):
    location = str(data_root / "sf0.001")
    work = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    files = _split(spark, location, "campaign_interactions", 3, work)
    inbox, sink, ckpt = work / "inbox", str(work / "sink"), str(work / "ckpt")
    orders = read_source(spark, location, "order_transactions")
    _deliver(files[:2], inbox)
    streaming.campaign_monthly_stream(spark, str(inbox), orders, sink, ckpt)
    _deliver(files[2:], inbox)
    streaming.campaign_monthly_stream(spark, str(inbox), orders, sink, ckpt)
    ix = facts.interactions(read_source(spark, location, "campaign_interactions"))
    expected = marketing.report_campaign_monthly(ix, facts.attributed_orders(orders, ix))
    _same(streaming.current_campaign_monthly(spark, sink), expected)


def test_merged_runs_leave_few_places():
    places = [run_place(batch) for batch in range(8**3)]
    assert places[:9] == [(0, 0), (0, 1), (0, 2), (0, 3), (0, 4), (0, 5), (0, 6), (1, 0), (0, 0)]
    assert places[-1] == (3, 0)
    assert len(set(places)) == 3 * 7 + 1


def _interaction(number, day, order, event="impression"):
    return (f"I{number}", "C1", f"U{number}", None, order, day and dt.datetime.fromisoformat(day), event, None, None, 1.0, 10.0, True)


def test_changed_orders_reach_old_months(spark, tmp_path):
    # Made up for the test: three months, one without a time, and orders that change afterwards.
    order_schema, ix_schema = SOURCE_SCHEMAS["order_transactions"], SOURCE_SCHEMAS["campaign_interactions"]

    def orders(**statuses):
        rows = [{"order_id": name, "order_status": status} for name, status in statuses.items()]
        return spark.createDataFrame([tuple(row.get(f.name) for f in order_schema) for row in rows], order_schema)

    interactions = spark.createDataFrame([
        _interaction(1, "2024-01-05", "A"), _interaction(2, "2024-02-05", "A", "conversion"),
        _interaction(3, "2024-03-05", "B", "conversion"), _interaction(4, None, "B"), _interaction(5, "2024-03-06", None),
    ], ix_schema)
    inbox, sink, ckpt = str(tmp_path / "inbox"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    interactions.coalesce(1).write.parquet(inbox)
    ix = facts.interactions(interactions)
    revenues = []
    for table in (orders(A="accepted"), orders(A="completed"), orders(A="completed", B="completed"), orders(B="failed")):
        streaming.campaign_monthly_stream(spark, inbox, table, sink, ckpt)
        now = streaming.current_campaign_monthly(spark, sink)
        _same(now, marketing.report_campaign_monthly(ix, facts.attributed_orders(table, ix)))
        revenues.append({str(r.report_month)[:7]: r.monthly_revenue_thb for r in now.collect()})
    assert revenues[0] == {"2024-01": None, "2024-02": None, "2024-03": None, "None": None}
    assert revenues[1] == {"2024-01": 10.0, "2024-02": 10.0, "2024-03": None, "None": None}
    assert revenues[2] == {"2024-01": 10.0, "2024-02": 10.0, "2024-03": 10.0, "None": 10.0}
    assert revenues[3] == revenues[0]
    assert _batches(ckpt) == 1


def test_unchanged_orders_rewrite_no_month(spark, data_root, tmp_path):
    location = str(data_root / "sf0.001")
    inbox, sink, ckpt = str(tmp_path / "inbox"), str(tmp_path / "sink"), str(tmp_path / "ckpt")
    read_source(spark, location, "campaign_interactions").coalesce(1).write.parquet(inbox)
    orders = read_source(spark, location, "order_transactions")
    streaming.campaign_monthly_stream(spark, inbox, orders, sink, ckpt)
    before = sorted((tmp_path / "sink" / "result").rglob("*.parquet"))
    streaming.campaign_monthly_stream(spark, inbox, orders, sink, ckpt)
    assert sorted((tmp_path / "sink" / "result").rglob("*.parquet")) == before
