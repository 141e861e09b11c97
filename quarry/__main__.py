"""Run one job from the command line.

    python -m quarry JOB DATA_DIR [--out PATH] [--format parquet|csv|json] [--master URL]

JOB names a job function of (spark, data_dir) inside the package, for
example ``plans.marts.delivery_activity_daily`` or
``streaming.ingest.stream_sessions_upsert``.  DATA_DIR holds the landed
tables as ``<name>.parquet``.  With ``--out`` the result is written there
(overwriting); without it the first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib

from quarry.session import build_session


def resolve(job: str):
    module, _, name = job.rpartition(".")
    if not module:
        raise SystemExit(f"job must be module.function, got {job!r}")
    return getattr(importlib.import_module(f"quarry.{module}"), name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m quarry", description=__doc__.split("\n")[0])
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--master")
    parser.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = build_session(f"quarry {args.job}", args.master)
    result = job(spark, args.data_dir)
    if args.out:
        writer = result.write.mode("overwrite").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.save(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
