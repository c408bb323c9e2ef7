"""Command line: ``spark-submit -m apnlens <command> ...`` or ``python -m apnlens <command> ...``.

Commands:
  latest          name the newest delivery of a landing folder, with its line count
  load-snapshot   replace staging with the cleaned newest delivery of a landing folder (once)
  refresh         keep staging current on file arrivals and every --interval (runs until stopped)
  convert         write the newest delivery as Parquet with its own columns
  append-history  append every delivery not yet in the history table
  quarantine      store over-long records of every delivery for audit
  status          the outcome message of one user's search (found, no record, denied)
  export          export one user's search from report tables as BOM CSV (entitled rows, or
                  with --gate every matching row once a gate row carries a user-held code)
"""

from __future__ import annotations

import argparse
import sys

from apnlens.functions.criteria import REPORT_KEYS
from apnlens.functions.feed_schema import DEFAULT_LABEL
from apnlens.session import build_session
from apnlens.sinks.csv_export import write_bom_csv
from apnlens.sinks.jdbc import DatabaseTable
from apnlens.sources.landing import read_landing_lines


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="apnlens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    latest = sub.add_parser("latest")
    latest.add_argument("--landing", required=True)
    load = sub.add_parser("load-snapshot")
    load.add_argument("--landing", required=True)
    load.add_argument("--staging", required=True)
    load.add_argument("--label", default=DEFAULT_LABEL)
    load.add_argument("--quarantine", help="also store the skipped records in this table")
    refresh = sub.add_parser("refresh")
    refresh.add_argument("--landing", required=True)
    refresh.add_argument("--staging", required=True)
    refresh.add_argument("--checkpoint", required=True)
    refresh.add_argument("--label", default=DEFAULT_LABEL)
    refresh.add_argument("--interval", default="600 seconds")
    refresh.add_argument("--quarantine", help="also store each load's skipped records here")
    refresh.add_argument("--audit", help="log every load that an arrival causes here")
    for loading in (load, refresh):
        loading.add_argument("--database", help="JDBC URL; --staging then names a table there")
    convert = sub.add_parser("convert")
    convert.add_argument("--landing", required=True)
    convert.add_argument("--dest", required=True)
    history = sub.add_parser("append-history")
    history.add_argument("--landing", required=True)
    history.add_argument("--history", required=True)
    quarantine = sub.add_parser("quarantine")
    quarantine.add_argument("--landing", required=True)
    quarantine.add_argument("--dest", required=True)
    export = sub.add_parser("export")
    status = sub.add_parser("status")
    for search in (export, status):
        tables = search.add_mutually_exclusive_group(required=True)
        tables.add_argument("--tables", help="folder of <name>.parquet tables")
        tables.add_argument("--database", help="JDBC URL of the database with apn_reports and entitlements")
        search.add_argument("--gate-database", help="JDBC URL of the database with gate_reports, if another")
        search.add_argument("--user", required=True)
        for key in REPORT_KEYS:
            search.add_argument("--" + key, default="")
    export.add_argument("--gate", action="store_true")
    export.add_argument("--dest", required=True)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(f"apnlens-{args.command}")
    from apnlens.plans import database_reports, feed, reports
    from apnlens.streaming import refresh
    if args.command in ("status", "export") and args.database:
        tables = database_reports.search_tables(spark, args.database, args.gate_database or args.database, args.user,
                                                {key: getattr(args, key) for key in REPORT_KEYS})
        if args.command == "status":
            print(*tables.status().first(), sep="\t")
        else:
            write_bom_csv(tables.released() if args.gate else tables.entitled(), args.dest)
            print(args.dest)
        return 0
    if args.command == "status":
        criteria = {key: getattr(args, key) for key in REPORT_KEYS}
        row = reports.report_status_check_job(spark, args.tables, user=args.user,
                                              criteria=criteria).first()
        print(row["status"], row["message"], sep="\t")
        return 0
    if args.command == "export":
        criteria = {key: getattr(args, key) for key in REPORT_KEYS}
        job = reports.gated_report_export_job if args.gate else reports.entitled_report_export_job
        job(spark, args.tables, user=args.user, criteria=criteria, dest=args.dest)
        print(args.dest)
        return 0
    staging = getattr(args, "staging", None)
    if getattr(args, "database", None):
        staging = DatabaseTable(args.database, staging)
    if args.command == "refresh":
        refresh.start_snapshot_refresh(spark, args.landing, staging, args.checkpoint,
                                       label=args.label, interval=args.interval,
                                       quarantine_table=args.quarantine, audit_log=args.audit)
        spark.streams.awaitAnyTermination()
        return 0
    landing = feed.Landing.from_folder(spark, args.landing)
    if args.command == "latest":
        row = feed.latest_file(landing).first()
        print(row["path"], row["modified_at"].isoformat(), row["line_count"])
    elif args.command == "load-snapshot":
        print(feed.load_snapshot(landing, staging, args.label, args.quarantine))
    elif args.command == "convert":
        print(feed.convert_newest_to_parquet(landing, args.dest))
    elif args.command == "append-history":
        appended, skipped = feed.append_history(landing, args.history)
        print("appended:", *appended, sep="\n  ")
        print("skipped (missing feed columns):", *skipped, sep="\n  ")
    elif args.command == "quarantine":
        print(feed.quarantine_bad_lines(read_landing_lines(spark, args.landing), args.dest))
    return 0


if __name__ == "__main__":
    sys.exit(main())
