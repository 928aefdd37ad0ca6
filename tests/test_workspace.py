"""Caches follow their inputs; lasting tables and streams survive a change of inputs."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from cargolens.functions.quantiles import exact_quantiles
from cargolens.plans import analysis_jobs, cleaning_jobs, incremental_jobs

TABLES = ["plants", "shipments", "stock_levels", "shipment_feed", "stock_changes", "cost_run_requests"]


@pytest.fixture()
def data_dir(test_data_dir):
    """A copy of the smallest tables that the test may change, each as a folder of files."""
    folder = tempfile.mkdtemp(prefix="cargolens-data-")
    for t in TABLES:
        os.makedirs(f"{folder}/{t}.parquet")
        shutil.copyfile(f"{test_data_dir}/sf0.001/{t}.parquet", f"{folder}/{t}.parquet/part-0.parquet")
    return folder


def keep_rows(data_dir, table, start, stop):
    path = f"{data_dir}/{table}.parquet/part-0.parquet"
    pq.write_table(pq.read_table(path).slice(start, stop - start), path)


def test_changed_inputs_reach_reports_and_keep_lasting_rows(spark, data_dir):
    before = cleaning_jobs.clean_shipments(spark, data_dir).count()
    days = incremental_jobs.daily_cost_upsert(spark, data_dir).select("cost_date").distinct().count()
    keep_rows(data_dir, "shipments", 0, 1000)
    keep_rows(data_dir, "cost_run_requests", 0, 3)
    assert cleaning_jobs.clean_shipments(spark, data_dir).count() <= 1000 < before
    again = incremental_jobs.daily_cost_upsert(spark, data_dir)
    assert 0 < again.select("cost_date").distinct().count() <= 3
    stored = spark.read.parquet(incremental_jobs.workspace(spark, data_dir).lasting("daily_cost"))
    assert stored.select("cost_date").distinct().count() == days


def test_streams_go_on_with_new_files_and_start_anew_after_a_replacement(spark, data_dir):
    feed = pq.read_table(f"{data_dir}/shipment_feed.parquet/part-0.parquet")
    first = incremental_jobs.shipment_feed_append(spark, data_dir).count()
    assert first == len(feed)
    pq.write_table(feed.slice(0, 7), f"{data_dir}/shipment_feed.parquet/part-1.parquet")
    assert incremental_jobs.shipment_feed_append(spark, data_dir).count() == first + 7
    keep_rows(data_dir, "shipment_feed", 0, 5)
    assert incremental_jobs.shipment_feed_append(spark, data_dir).count() == 12


def test_appended_shipments_are_seen_on_request(spark, data_dir):
    plain = cleaning_jobs.clean_shipments(spark, data_dir).count()
    appended = incremental_jobs.shipment_feed_append(spark, data_dir)
    both = cleaning_jobs.clean_shipments(spark, data_dir, with_appended=True)
    assert cleaning_jobs.clean_shipments(spark, data_dir).count() == plain < both.count()
    new = both.join(appended, "Shipment_ID", "left_semi")
    assert both.count() - new.count() <= plain and new.count() == new.distinct().count() > 0


def test_quality_log_holds_backfilled_and_streamed_rows(spark, data_dir):
    backfilled = incremental_jobs.quality_log_batch(spark, data_dir).count()
    streamed = incremental_jobs.quality_log_stream(spark, data_dir).count()
    assert incremental_jobs.quality_log(spark, data_dir).count() == backfilled + streamed


def test_column_moments_name_the_clean_tables(spark, data_dir):
    names = {r.table_name for r in analysis_jobs.column_moments(spark, data_dir).collect()}
    assert names == {"clean_shipments", "clean_stock_levels", "clean_plants"}


def test_quantiles_between_heavily_repeated_values(spark):
    table = spark.range(6000).selectExpr("cast(id % 2 as double) as flag", "cast(id % 4 as double) as few")
    got = exact_quantiles(table, ["flag", "few"], [0.25, 0.5, 0.75], collect_limit=100)
    assert [got[("flag",)][p] for p in (0.25, 0.5, 0.75)] == [0.0, 0.5, 1.0]
    assert [got[("few",)][p] for p in (0.25, 0.5, 0.75)] == [0.75, 1.5, 2.25]
