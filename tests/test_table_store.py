"""The table store: builds stay readable, do not mix, and appear only when whole."""

from __future__ import annotations

import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from ordermesh.plans import jobs
from ordermesh.plans.context import BuildContext
from ordermesh.sources import TableStore, default_store


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))


def test_a_result_stays_readable_after_a_rebuild(spark, store):
    before = store.write(spark.range(3), "numbers")
    store.write(spark.range(5), "numbers")
    assert before.count() == 3
    assert store.read("numbers").count() == 5


def test_two_jobs_write_one_table_at_once(spark, store):
    with ThreadPoolExecutor(4) as pool:
        results = list(pool.map(lambda n: store.write(spark.range(n), "numbers").count(), range(1, 9)))
    assert results == list(range(1, 9))
    assert store.read("numbers").count() in results


def test_a_failed_write_leaves_the_table(spark, store):
    store.write(spark.range(3), "numbers")
    with pytest.raises(Exception):
        store.write(spark.range(3).selectExpr("raise_error('stopped') AS id"), "numbers")
    assert store.read("numbers").count() == 3
    assert not store.exists("letters")


def test_folders_with_equal_last_names_have_their_own_stores(spark):
    assert default_store(spark, "/data/a/shop").root != default_store(spark, "/data/b/shop").root
    assert default_store(spark, "/data/a/shop/").root == default_store(spark, "/data/a/shop").root


def test_reports_and_rules_read_the_stored_summary(spark, data_root, tmp_path):
    location = str(tmp_path / "copy")
    shutil.copytree(data_root / "sf0.001", location)
    profile = jobs.driver_profile(spark, location)
    # A marker row and a row without a key, made up for this test.
    marks = profile.limit(1).withColumn("driver_id", profile.driver_id.substr(1, 0))
    nameless = marks.selectExpr("CAST(NULL AS STRING) AS driver_id", *profile.columns[1:])
    ctx = BuildContext.for_location(spark, location)
    ctx.write(profile.unionByName(marks).unionByName(nameless), "driver_profile")
    assert jobs.report_driver_performance(spark, location).where("driver_id = ''").count() == 1
    rules = jobs.run_quality_suite(spark, location).where("rule LIKE '%driver_profile%driver_id%' AND kind LIKE '%null%'")
    assert [row.violations for row in rules.collect()] == [1]


def test_only_builds_replaced_long_ago_can_go(spark, store):
    first = store.write(spark.range(3), "numbers")
    store.write(spark.range(4), "numbers")
    store.write(spark.range(9), "letters")
    assert store.superseded_builds().count() == 0
    gone = store.superseded_builds(min_age_seconds=0).collect()
    assert [row.table for row in gone] == ["numbers"]
    assert first.inputFiles()[0].startswith("file://" + gone[0].folder + "/")
