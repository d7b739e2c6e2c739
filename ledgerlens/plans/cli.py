"""Command line for the end-to-end jobs, for ``spark-submit``.

    spark-submit --py-files ledgerlens.zip ledgerlens/plans/cli.py audit-report \
        --ledger /data/ledger --output /out/audit
    python -m ledgerlens.plans.cli feed-ingest --feed-lines /data/feed_lines \
        --feed-files /data/feed_files --output /out/ingest

Every job reads its inputs, writes its outputs below ``--output`` (replacing
earlier ones) and prints a one-line summary.  The session comes from the
submitting environment, with the web UI off; jobs that checkpoint need
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession

from ledgerlens.operators.audit import audit
from ledgerlens.plans import jobs


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerlens", description="Ledger audit jobs on Spark.")
    commands = parser.add_subparsers(dest="command", required=True)

    report = commands.add_parser("audit-report", help="audit a ledger and write the audit and every report table")
    report.add_argument("--ledger", required=True)
    report.add_argument("--output", required=True)
    report.add_argument("--input-format", default="parquet", choices=["parquet", "csv"])

    bundle = commands.add_parser("report-bundle", help="write the report tables of a ledger's audit")
    bundle.add_argument("--ledger", required=True)
    bundle.add_argument("--output", required=True)
    bundle.add_argument("--format", default="parquet", choices=["parquet", "csv"])

    recon = commands.add_parser("reconciliation", help="recreate the typed ledger table and write the seven result sets")
    recon.add_argument("--ledger", required=True)
    recon.add_argument("--output", required=True)
    recon.add_argument("--database", default="ledger_audit")
    recon.add_argument("--table", default="ledger")
    recon.add_argument("--database-location", default=None)

    for name, text in [
        ("feed-ingest", "load the current deliveries into the typed table; quarantine rejected lines"),
        ("feed-audit-report", "ingest the current deliveries, audit the accepted lines and write every report"),
    ]:
        command = commands.add_parser(name, help=text)
        command.add_argument("--feed-lines", required=True)
        command.add_argument("--feed-files", required=True)
        command.add_argument("--output", required=True)

    upsert = commands.add_parser("ledger-upsert", help="merge accepted feed lines into the ledger by record id")
    upsert.add_argument("--ledger", required=True)
    upsert.add_argument("--feed-lines", required=True)
    upsert.add_argument("--feed-files", required=True)
    upsert.add_argument("--output", required=True)

    files = commands.add_parser("csv-files-audit", help="audit ledgers kept as whole CSV texts; write reports and quarantine")
    files.add_argument("--ledger-files", required=True)
    files.add_argument("--output", required=True)

    refresh = commands.add_parser("ledger-refresh", help="merge new deliveries and report which records' findings changed")
    refresh.add_argument("--ledger", required=True)
    refresh.add_argument("--feed-lines", required=True)
    refresh.add_argument("--feed-files", required=True)
    refresh.add_argument("--output", required=True)

    repair = commands.add_parser("ledger-repair", help="write the ledger with one spelling per dimension value")
    repair.add_argument("--ledger", required=True)
    repair.add_argument("--output", required=True)
    return parser


def run(argv: list[str], spark: SparkSession) -> str:
    """Run one job from command-line arguments; returns its summary line."""
    return _run(_parser().parse_args(argv), spark)


def _run(args: argparse.Namespace, spark: SparkSession) -> str:
    if args.command == "audit-report":
        audited = jobs.audit_report_job(spark, args.ledger, args.output, args.input_format)
        return f"audited {audited.count()} rows into {args.output}"
    if args.command == "report-bundle":
        audited_path = os.path.join(args.output, "_audit")
        audit(spark.read.parquet(args.ledger)).write.mode("overwrite").parquet(audited_path)
        paths = jobs.write_reports(spark.read.parquet(audited_path), args.output, args.format)
        return f"wrote {len(paths)} report tables into {args.output}"
    if args.command == "reconciliation":
        counts = jobs.reconciliation_job(
            spark, args.ledger, args.output, args.database, args.table, args.database_location
        ).collect()
        return ", ".join(f"{r.query_name}={r.rows}" for r in counts)
    if args.command == "feed-ingest":
        accepted = jobs.feed_ingest_job(spark, args.feed_lines, args.feed_files, args.output)
        return f"loaded {accepted.count()} accepted lines into {args.output}"
    if args.command == "feed-audit-report":
        audited = jobs.feed_audit_report_job(spark, args.feed_lines, args.feed_files, args.output)
        return f"audited {audited.count()} accepted lines into {args.output}"
    if args.command == "csv-files-audit":
        audited = jobs.csv_ledger_audit_job(spark, args.ledger_files, args.output)
        return f"audited {audited.count()} records into {args.output}"
    if args.command == "ledger-refresh":
        changed = jobs.ledger_refresh_audit_job(spark, args.ledger, args.feed_lines, args.feed_files, args.output)
        return f"findings of {changed.count()} records changed; written into {args.output}"
    if args.command == "ledger-repair":
        repaired = jobs.ledger_repair_job(spark, args.ledger, args.output)
        return f"wrote {repaired.count()} rows to {args.output}"
    merged = jobs.ledger_upsert_job(spark, args.ledger, args.feed_lines, args.feed_files, args.output)
    return f"merged ledger holds {merged.count()} records at {args.output}"


def main() -> None:
    args = _parser().parse_args(sys.argv[1:])
    # Batch jobs need no web UI; stage and task times are in Spark's event log.
    spark = SparkSession.builder.appName("ledgerlens").config("spark.ui.enabled", "false").getOrCreate()
    print(_run(args, spark))


if __name__ == "__main__":
    main()
