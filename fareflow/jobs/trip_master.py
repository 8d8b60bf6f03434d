"""Build the trusted trip table from trip history, landed lines and corrections.

    python -m fareflow.jobs.trip_master --trips /data/cab_trips.parquet --lines /data/trip_files.parquet \\
        --fixes /data/trip_fixes.parquet --out /data/trip_master

Writes ``trips`` (partitioned by trip month), ``quarantine`` (rejected lines
with the reason) and ``unknown_fixes`` (corrections of trips never delivered).
``--landing`` reads a folder of CSV files instead of a table of their lines.
"""

from __future__ import annotations

import argparse

from fareflow.plans.master import write_master
from fareflow.session import build_session
from fareflow.sources.landing import read_landing_folder


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    ap.add_argument("--trips", required=True, help="trip history table")
    lines = ap.add_mutually_exclusive_group(required=True)
    lines.add_argument("--lines", help="table of landed lines")
    lines.add_argument("--landing", help="folder of landed CSV files")
    ap.add_argument("--fixes", required=True, help="correction log table")
    ap.add_argument("--out", required=True, help="output folder")
    ap.add_argument("--master", default=None)
    args = ap.parse_args(argv)
    spark = build_session(master=args.master, app_name="fareflow-trip-master")
    landed = read_landing_folder(spark, args.landing) if args.landing else spark.read.parquet(args.lines)
    write_master(spark.read.parquet(args.trips), landed, spark.read.parquet(args.fixes), args.out)


if __name__ == "__main__":
    main()
