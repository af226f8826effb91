"""Command-line entry points for the batch jobs that run on a schedule.

    python -m ridelake.cli monthly-revenue --input_green G --input_yellow Y --output OUT [--files N]
    python -m ridelake.cli load-month --raw RAW --target T --work W --service yellow --year 2019 --month 1
    python -m ridelake.cli backfill --yellow Y --green G --lake L --start 2019-01 --end 2020-12
    python -m ridelake.cli zone-revenue-stream --data DIR --base B [--drain]
"""

from __future__ import annotations

import argparse

from ridelake.plans import loads, revenue
from ridelake.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ridelake")
    sub = parser.add_subparsers(dest="command", required=True)
    rev = sub.add_parser("monthly-revenue", help="monthly revenue per pickup zone id and service")
    rev.add_argument("--input_green", required=True)
    rev.add_argument("--input_yellow", required=True)
    rev.add_argument("--output", required=True)
    rev.add_argument("--files", type=int, default=None)
    load = sub.add_parser("load-month", help="idempotent load of one monthly file")
    load.add_argument("--raw", required=True)
    load.add_argument("--target", required=True)
    load.add_argument("--work", required=True)
    load.add_argument("--service", choices=["yellow", "green"], required=True)
    load.add_argument("--year", type=int, required=True)
    load.add_argument("--month", type=int, required=True)
    back = sub.add_parser("backfill", help="load the monthly files a lake lacks")
    back.add_argument("--yellow", required=True)
    back.add_argument("--green", required=True)
    back.add_argument("--lake", required=True)
    back.add_argument("--start", required=True)
    back.add_argument("--end", required=True)
    stream = sub.add_parser("zone-revenue-stream", help="hourly zone revenue from ride events, upserted")
    stream.add_argument("--data", required=True, help="folder holding the ride_messages records")
    stream.add_argument("--base", required=True, help="folder for the table and the checkpoint")
    stream.add_argument("--drain", action="store_true", help="process what is there and stop")
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"ridelake-{args.command}")
    if args.command == "monthly-revenue":
        revenue.run_monthly_revenue_job(spark, args.input_green, args.input_yellow, args.output, args.files)
    elif args.command == "zone-revenue-stream":
        from ridelake.streaming import jobs

        jobs.stream_zone_revenue_hourly(spark, args.data, available_now=args.drain, base=args.base)
    elif args.command == "load-month":
        loads.load_month_job(spark, args.raw, args.target, args.service, args.year, args.month, args.work)
    else:
        raw = {"yellow": spark.read.parquet(args.yellow), "green": spark.read.parquet(args.green)}
        loads.backfill_months(spark, raw, args.lake, args.start, args.end).show(200, truncate=False)


if __name__ == "__main__":
    main()
