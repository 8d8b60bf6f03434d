"""Trip history maintenance: deduplicate deliveries, then merge the correction log.

    python -m fareflow.jobs.trip_history --tables /data/fleet --table /data/trips_current

The corrected table lies in ``<table>/trips``, partitioned by trip month. Each
run replaces its months in place; one with the same log leaves the same rows.
``<table>/orphans`` lists the fixes of unknown trips.
"""

from __future__ import annotations

import argparse

from fareflow.operators.months import replace_months
from fareflow.plans import history
from fareflow.session import build_session


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    ap.add_argument("--tables", required=True, help="folder holding cab_trips and trip_fixes")
    ap.add_argument("--table", required=True, help="folder of the maintained trip table")
    ap.add_argument("--master", default=None)
    args = ap.parse_args(argv)
    spark = build_session(master=args.master, app_name="fareflow-trip-history")
    replace_months(history.trip_fix_merge(spark, args.tables), f"{args.table}/trips")
    history.trip_fix_orphans(spark, args.tables).write.mode("overwrite").parquet(f"{args.table}/orphans")


if __name__ == "__main__":
    main()
