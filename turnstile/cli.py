"""Command-line entry point: run a job or write a report.

Run with ``spark-submit`` (or plain ``python``) so the cluster's settings,
including ``spark.checkpoint.dir``, apply. The stream commands handle the booking files that have
arrived since the last run with the same checkpoint folder, then stop::

    spark-submit --py-files turnstile.zip turnstile/cli.py load-tables --input IN --output OUT
    python -m turnstile.cli process-bookings --input IN --output OUT --cutoff "2026-02-01 00:00:00"
    python -m turnstile.cli stream-admit-bookings --input IN --output OUT --checkpoint CK --cutoff "2026-02-01 00:00:00"
    python -m turnstile.cli report class_popularity --input IN --output OUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from turnstile.plans import catalog, jobs
from turnstile.sources.tables import Tables
from turnstile.streaming import bookings_stream, desk_stream


def _session(web_ui: bool) -> SparkSession:
    builder = SparkSession.builder.appName("turnstile")
    if not web_ui:
        builder = builder.config("spark.ui.enabled", "false")
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="turnstile")
    parser.add_argument("--web-ui", action="store_true", help="start Spark's web UI (off by default)")
    sub = parser.add_subparsers(dest="command", required=True)

    def command(name: str, *extra: str):
        p = sub.add_parser(name)
        p.add_argument("--input", required=True, help="folder holding <table>.parquet")
        p.add_argument("--output", required=True, help="folder the job writes to")
        for option in extra:
            p.add_argument(f"--{option}", required=True)
        return p

    command("load-tables")
    command("strict-load-tables")
    command("integrity-report")
    command("admit-bookings", "cutoff")
    p = command("process-bookings", "cutoff")
    p.add_argument("--as-of", help="leave later requests to the next run")
    p.add_argument("--threshold", type=int, default=catalog.MAINTENANCE_THRESHOLD)
    command("replay-front-desk", "cutoff")
    command("rebook-refused", "cutoff")
    command("cancel-bookings", "as-of")
    command("front-desk-cycle", "cutoff", "as-of")
    command("register-members", "as-of")
    command("load-valid-rows")
    command("merge-duplicate-members")
    command("renew-memberships", "as-of")
    command("purge-orphan-bookings")
    command("dedupe-payments")
    command("status-changes", "before", "after")
    command("stream-ingest-bookings", "checkpoint")
    command("stream-class-popularity", "checkpoint")
    command("publish-reports", "as-of")
    command("stream-daily-bookings", "checkpoint")
    command("stream-desk-requests", "checkpoint", "as-of")
    p = command("stream-admit-bookings", "checkpoint", "cutoff")
    p.add_argument("--threshold", type=int, default=catalog.MAINTENANCE_THRESHOLD)
    report = sub.add_parser("report", help="write one packaged report as Parquet")
    report.add_argument("name")
    report.add_argument("--input", required=True)
    report.add_argument("--output", required=True)

    args = parser.parse_args(argv)
    spark = _session(args.web_ui)
    c = args.command
    if c == "load-tables":
        result = jobs.load_tables(spark, args.input, args.output)
    elif c == "strict-load-tables":
        result = jobs.strict_load_tables(spark, args.input, args.output)
    elif c == "integrity-report":
        result = jobs.integrity_report(spark, args.input, args.output)
    elif c == "admit-bookings":
        result = jobs.admit_bookings(spark, args.input, args.output, args.cutoff)
    elif c == "process-bookings":
        result = jobs.process_bookings(spark, args.input, args.output, args.cutoff, args.threshold, args.as_of)
    elif c == "cancel-bookings":
        result = jobs.cancel_bookings(spark, args.input, args.output, args.as_of)
    elif c == "front-desk-cycle":
        result = jobs.front_desk_cycle(
            spark, args.input, args.output, args.cutoff, args.as_of, catalog.MAINTENANCE_THRESHOLD
        )
    elif c == "replay-front-desk":
        result = jobs.replay_front_desk(spark, args.input, args.output, args.cutoff, catalog.MAINTENANCE_THRESHOLD)
    elif c == "rebook-refused":
        result = jobs.rebook_refused(spark, args.input, args.output, args.cutoff)
    elif c == "register-members":
        result = jobs.register_members(spark, args.input, args.output, args.as_of)
    elif c == "load-valid-rows":
        result = jobs.load_valid_rows(spark, args.input, args.output)
    elif c == "merge-duplicate-members":
        result = jobs.merge_duplicate_members(spark, args.input, args.output)
    elif c == "renew-memberships":
        result = jobs.renew_memberships(spark, args.input, args.output, args.as_of)
    elif c == "purge-orphan-bookings":
        result = jobs.purge_orphan_bookings(spark, args.input, args.output)
    elif c == "dedupe-payments":
        result = jobs.dedupe_payments(spark, args.input, args.output)
    elif c == "status-changes":
        result = jobs.status_changes(spark, args.input, args.output, args.before, args.after)
    elif c == "publish-reports":
        result = jobs.publish_reports(spark, args.input, args.output, args.as_of)
    elif c == "stream-daily-bookings":
        result = bookings_stream.daily_bookings_stream(
            spark, args.input, Tables(spark, args.input), args.output, args.checkpoint
        )
    elif c == "stream-desk-requests":
        result = desk_stream.desk_stream(
            spark, args.input, Tables(spark, args.input), args.output, args.checkpoint, args.as_of
        )
    elif c == "stream-ingest-bookings":
        result = bookings_stream.ingest_bookings(spark, args.input, args.output, args.checkpoint)
    elif c == "stream-class-popularity":
        result = bookings_stream.class_popularity_stream(
            spark, args.input, Tables(spark, args.input), args.output, args.checkpoint
        )
    elif c == "stream-admit-bookings":
        bookings_stream.admission_stream(
            spark, args.input, Tables(spark, args.input), args.output, args.checkpoint, args.cutoff, args.threshold
        )
        result = bookings_stream.admission_outcomes(spark, args.output)
    else:
        getattr(catalog, args.name)(spark, args.input).write.mode("overwrite").parquet(args.output)
        return
    print(f"{c}: {result.count()} result rows; output in {args.output}")


if __name__ == "__main__":
    main()
