"""Run one job over a trip data folder from the command line.

    python -m tripfare analysis.weekday_median /data/trips --show
    spark-submit --py-files tripfare.zip tripfare/__main__.py \
        retrain.run_daily_retrain /data/trips --out /data/out/predictions

``JOB`` is ``module.function`` of :mod:`tripfare.plans` (``analysis``,
``models``, ``retrain``, ``feed``, ``demand``, ``intake``).  The result is
written as Parquet to ``--out`` (replacing what is there) and/or printed with ``--show``.
"""

from __future__ import annotations

import argparse
import importlib

from tripfare.session import build_session

PLAN_MODULES = ("analysis", "models", "retrain", "feed", "demand", "intake")


def resolve(job: str):
    """The job function named ``module.function`` of the plans package."""
    module_name, _, function = job.partition(".")
    if module_name not in PLAN_MODULES or not function:
        raise SystemExit(f"unknown job {job!r}; use one of {', '.join(PLAN_MODULES)} followed by .name")
    module = importlib.import_module(f"tripfare.plans.{module_name}")
    fn = getattr(module, function, None)
    if fn is None or not callable(fn):
        raise SystemExit(f"{module_name} has no job {function!r}")
    return fn


def main(argv: list[str] | None = None) -> None:
    """Run one job over a data folder; write and/or show its result."""
    parser = argparse.ArgumentParser(prog="tripfare", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module.function of tripfare.plans, e.g. analysis.weekday_median")
    parser.add_argument("data_dir", help="folder holding the trip tables as Parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, nargs="?", const=20, help="print the first rows")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)

    job = resolve(args.job)
    spark = build_session(app_name=f"tripfare {args.job}", master=args.master)
    result = job(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
