"""Each job's result equals an independent DuckDB statement of it over the same tables."""

import os

import pytest
from sensorlake.plans import messages as message_jobs
from sensorlake.plans import summaries as summary_jobs
from tests.oracle import assert_same_rows


def test_arrival_jobs_match_running_maximum(spark, data_dir):
    from sensorlake.plans import arrival

    tables = os.path.join(data_dir, "odd")
    late = assert_same_rows(arrival.late_row_audit(spark, tables), tables, arrival.LATE_ROWS_SQL)
    assert late > 0
    assert_same_rows(arrival.arrival_order_summary(spark, tables), tables, arrival.ARRIVAL_ORDER_SUMMARY_SQL)
    assert assert_same_rows(arrival.summary_corrections(spark, tables), tables, arrival.SUMMARY_CORRECTIONS_SQL) > 0
    assert assert_same_rows(arrival.watermark_delay_study(spark, tables), tables, arrival.WATERMARK_DELAYS_SQL) > 0


def test_replay_quarantine_matches_rejects(spark, data_dir, tmp_path):
    tables = os.path.join(data_dir, "odd")
    quarantine = str(tmp_path / "quarantine")
    summary_jobs.replay_topic_summary(spark, tables, quarantine_dir=quarantine)
    stored = spark.read.parquet(quarantine)
    assert assert_same_rows(stored, tables, message_jobs.REJECTED_MESSAGES_SQL) > 0
