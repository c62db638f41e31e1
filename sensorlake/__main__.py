"""Run a sensorlake job from the command line.

    python -m sensorlake <job> <tables_dir> [--out DIR] [--show N]

The job reads the Parquet tables in ``tables_dir``; jobs that write results
use ``--out`` (default: a new folder under ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from sensorlake.plans import arrival, dimension, messages, records, summaries, synthetic
from sensorlake.streaming import landing, latest, live_names, sql, summary, window_apply

JOBS = {
    "batch_window_summary": summaries.batch_window_summary,
    "hourly_window_summary": summaries.hourly_window_summary,
    "sql_window_summary": summaries.sql_window_summary,
    "window_apply_summary": summaries.window_apply_summary,
    "approx_window_median": summaries.approx_window_median,
    "enrich_lookup_left": summaries.enrich_lookup_left,
    "replay_topic_summary": summaries.replay_topic_summary,
    "decode_json_events": messages.decode_json_events,
    "decode_rejects": messages.decode_rejects,
    "unparsable_payloads": messages.unparsable_payloads,
    "payload_field_inventory": messages.payload_field_inventory,
    "abnormal_periods": summaries.abnormal_periods,
    "hot_group_summary": summaries.hot_group_summary,
    "watermark_delay_study": arrival.watermark_delay_study,
    "late_row_audit": arrival.late_row_audit,
    "arrival_order_summary": arrival.arrival_order_summary,
    "encode_json_aggregates": records.encode_json_aggregates,
    "read_aggregate_records": records.read_aggregate_records,
    "encode_keyed_events": records.encode_keyed_events,
    "dimension_listing": dimension.dimension_listing,
    "shared_type_names": dimension.shared_type_names,
    "dimension_constraint_report": dimension.dimension_constraint_report,
    "dimension_upsert": dimension.dimension_upsert,
    "generate_events": synthetic.generate_events,
    "synthetic_event_feed": synthetic.synthetic_event_feed,
    "stream_window_summary": summary.stream_window_summary,
    "stream_readings_summary": summary.stream_readings_summary,
    "stream_land_readings": landing.stream_land_readings,
    "stream_live_names_summary": live_names.stream_live_names_summary,
    "stream_window_apply": window_apply.stream_window_apply,
    "stream_sql_summary": sql.stream_sql_summary,
    "stream_quarantine_summary": landing.stream_quarantine_summary,
    "stream_latest_readings": latest.stream_latest_readings,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m sensorlake", description="Run a telemetry job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir", help="folder holding the Parquet tables")
    parser.add_argument("--out", default=None, help="output folder for jobs that write results")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"sensorlake-{args.job}").getOrCreate()
    job = JOBS[args.job]
    kwargs = {"out_dir": args.out} if args.out and "out_dir" in inspect.signature(job).parameters else {}
    result = job(spark, args.tables_dir, **kwargs)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
