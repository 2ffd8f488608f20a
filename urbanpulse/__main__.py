"""Run the whole job chain from the command line.

    python -m urbanpulse --data <folder of landed tables> --out <run folder>

The landed folder holds ``service_requests.parquet``, ``taxonomy_rules.parquet``
and ``weather_payloads.parquet``. Rerunning with the same ``--out`` resumes a
stopped run: finished steps are skipped, the rest are redone.
"""

from __future__ import annotations

import argparse

from urbanpulse.plans.pipeline import run_pipeline
from urbanpulse.session import get_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="urbanpulse", description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="folder of the landed input tables")
    parser.add_argument("--out", required=True, help="run folder for every written table")
    parser.add_argument("--model-type", default="additive", choices=["additive", "trees"])
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    parser.add_argument("--no-gate", action="store_true",
                        help="keep going when slices fail the accuracy gate (metrics stay unpublished)")
    args = parser.parse_args(argv)
    spark = get_session("urbanpulse-refresh", master=args.master)
    counts = run_pipeline(spark, args.data, args.out, model_type=args.model_type,
                          fail_on_gate=not args.no_gate)
    for row in counts.collect():
        print(f"{row.table_name}\t{row.n_rows}")


if __name__ == "__main__":
    main()
