"""Continuous ingest of trip CSV files as they land.

    python -m fareflow.jobs.stream_ingest --landing /data/landing --out /data/trips_stream \\
        --checkpoint /shared/checkpoints/trip_ingest [--once]

Keeps its progress in the checkpoint folder: a restart resumes with the first
file not yet committed, so no file is lost or loaded twice. ``--once``
processes the files present now and stops (for scheduled runs).
"""

from __future__ import annotations

import argparse

from fareflow.session import build_session
from fareflow.streaming.ingest import start_trip_ingest


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    ap.add_argument("--landing", required=True)
    ap.add_argument("--out", required=True)
    ap.add_argument("--checkpoint", required=True)
    ap.add_argument("--files-per-batch", type=int, default=None)
    ap.add_argument("--once", action="store_true")
    ap.add_argument("--master", default=None)
    args = ap.parse_args(argv)
    spark = build_session(master=args.master, app_name="fareflow-stream-ingest")
    query = start_trip_ingest(spark, args.landing, args.out, args.checkpoint,
                              files_per_batch=args.files_per_batch, available_now=args.once)
    query.awaitTermination()


if __name__ == "__main__":
    main()
