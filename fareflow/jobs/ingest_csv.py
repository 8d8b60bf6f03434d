"""Batch ingest of a landing folder of trip CSV files.

    python -m fareflow.jobs.ingest_csv --landing /data/landing --out /data/trips_clean

Writes ``<out>/trips`` (one row per trip, partitioned by trip month) and
``<out>/quarantine`` (rejected lines with the first rule broken). Both are
recomputed from the whole folder, so a rerun after a stop leaves the same
tables; ``fareflow.jobs.stream_ingest`` loads new files incrementally.
"""

from __future__ import annotations

import argparse

from fareflow.plans.landing import write_ingest
from fareflow.session import build_session
from fareflow.sources.landing import read_landing_folder


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    ap.add_argument("--landing", required=True, help="folder of landed CSV files")
    ap.add_argument("--out", required=True, help="output root for trips/ and quarantine/")
    ap.add_argument("--master", default=None)
    args = ap.parse_args(argv)
    spark = build_session(master=args.master, app_name="fareflow-ingest-csv")
    write_ingest(read_landing_folder(spark, args.landing), args.out)


if __name__ == "__main__":
    main()
