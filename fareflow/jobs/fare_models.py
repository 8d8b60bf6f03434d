"""The fare model job: encode, split 80/20, fit least squares and a grid-searched forest.

    python -m fareflow.jobs.fare_models --tables /data/fleet --out /data/fare_models

Writes ``<out>/comparison`` (test MSE per model), ``<out>/grid`` (mean fold MSE
per forest candidate) and ``<out>/chosen`` (the chosen forest parameters).
The same seed gives the same split and results on any cluster layout.
"""

from __future__ import annotations

import argparse

from fareflow.plans import modelling
from fareflow.session import build_session


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    ap.add_argument("--tables", required=True, help="folder holding cab_trips.parquet")
    ap.add_argument("--out", required=True)
    ap.add_argument("--depths", type=int, nargs="*", default=None)
    ap.add_argument("--trees", type=int, nargs="*", default=None)
    ap.add_argument("--splits", type=int, nargs="*", default=None)
    ap.add_argument("--master", default=None)
    args = ap.parse_args(argv)
    spark = build_session(master=args.master, app_name="fareflow-fare-models")
    res, chosen, grid = modelling.compare_models(spark, args.tables, args.depths, args.trees,
                                                 args.splits, with_grid=True)
    res.write.mode("overwrite").parquet(f"{args.out}/comparison")
    grid.write.mode("overwrite").parquet(f"{args.out}/grid")
    spark.createDataFrame([chosen]).write.mode("overwrite").parquet(f"{args.out}/chosen")


if __name__ == "__main__":
    main()
