"""Command line for the lake's scheduled jobs.

    python -m kerbside backfill     --tables DIR --lake ROOT
    python -m kerbside incremental  --tables DIR --lake ROOT [--lookback-hours N]
    python -m kerbside incremental  --jdbc-url URL --jdbc-user U --jdbc-password P --lake ROOT
    python -m kerbside stream       --landing DIR --lake ROOT --checkpoint DIR [--every "3 hours"]
    python -m kerbside report NAME  --tables DIR [--show N]

The Spark master, shuffle partitions and checkpoint folder come from the usual
Spark settings (``spark-submit`` or ``spark-defaults.conf``); the checkpoint
folder must be shared storage.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from pyspark.sql import SparkSession

from kerbside.plans import ingest, jobs
from kerbside.session import apply_session_conf
from kerbside.sources.star import SalesStar
from kerbside.streaming.ingest import start_lake_ingest


def _star(spark: SparkSession, args) -> SalesStar:
    if args.jdbc_url:
        props = {"user": args.jdbc_user or "", "password": args.jdbc_password or ""}
        return SalesStar.from_jdbc(spark, args.jdbc_url, args.jdbc_partitions, props)
    return SalesStar.from_table_folder(spark, args.tables)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="kerbside", description="Sales lake jobs on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("backfill", "incremental"):
        p = sub.add_parser(name)
        p.add_argument("--tables", help="table folder holding the source star")
        p.add_argument("--jdbc-url")
        p.add_argument("--jdbc-user")
        p.add_argument("--jdbc-password")
        p.add_argument("--jdbc-partitions", type=int, default=64)
        p.add_argument("--lake", required=True)
        if name == "incremental":
            p.add_argument("--lookback-hours", type=float, default=0.0)
    s = sub.add_parser("stream")
    s.add_argument("--landing", required=True, help="landing folder; files under <landing>/landing/*/")
    s.add_argument("--glob", default="landing/*/*.csv")
    s.add_argument("--lake", required=True)
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--every", help='processing-time trigger such as "3 hours"; default: process what is there and stop')
    s.add_argument("--max-files-per-trigger", type=int)
    r = sub.add_parser("report")
    r.add_argument("name", help="a job of kerbside.plans.jobs, e.g. kpi_summary")
    r.add_argument("--tables", required=True)
    r.add_argument("--show", type=int, default=50)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"kerbside-{args.command}").getOrCreate()
    apply_session_conf(spark)
    if args.command == "backfill":
        ingest.backfill_load(spark, _star(spark, args), args.lake)
        print(json.dumps({"lake": args.lake, "status": "loaded"}))
    elif args.command == "incremental":
        lookback = dt.timedelta(hours=args.lookback_hours) if args.lookback_hours else None
        result = ingest.incremental_load(spark, _star(spark, args), args.lake, lookback=lookback)
        print(json.dumps({
            "watermark": result.watermark.isoformat() if result.watermark else None,
            "rows_extracted": result.rows_extracted,
            "rows_appended": result.rows_appended,
        }))
    elif args.command == "stream":
        query = start_lake_ingest(
            spark, f"{args.landing.rstrip('/')}/{args.glob}", args.landing, args.lake, args.checkpoint,
            max_files_per_trigger=args.max_files_per_trigger,
            available_now=args.every is None, processing_time=args.every,
        )
        query.awaitTermination()
    else:
        getattr(jobs, args.name)(spark, args.tables).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
