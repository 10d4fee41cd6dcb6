"""Run one job from the command line.

    python -m tablesmith sales.daily_sales_by_category /landing/2015-07-01 --output /warehouse --show 20

``JOB`` is ``<module>.<function>`` inside ``tablesmith.plans`` (for example ``marketing.split_export``);
the job reads the landed Parquet tables in ``FOLDER``. On a cluster, submit this module with
``spark-submit`` and the cluster's own settings; locally a session with ``--cores`` threads is used.
"""

from __future__ import annotations

import argparse
import importlib
import sys

from pyspark.sql import SparkSession

from tablesmith.session import OUTPUT_DIR_CONF, local_session


def resolve(job: str):
    module_name, _, func_name = job.rpartition(".")
    if not module_name or not func_name or func_name.startswith("_"):
        raise SystemExit(f"job must look like <module>.<function>, got {job!r}")
    module = importlib.import_module(f"tablesmith.plans.{module_name}")
    fn = getattr(module, func_name, None)
    if not callable(fn):
        raise SystemExit(f"no job {func_name!r} in tablesmith.plans.{module_name}")
    return fn


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tablesmith", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> in tablesmith.plans")
    parser.add_argument("folder", help="folder holding the landed <table>.parquet files")
    parser.add_argument("--output", help="where jobs write their tables (tablesmith.output.dir)")
    parser.add_argument("--checkpoints", help="shared checkpoint folder when the session has none")
    parser.add_argument("--cores", type=int, default=8, help="threads of a local session")
    parser.add_argument("--show", type=int, default=20, help="rows of the result to print (0: count only)")
    args = parser.parse_args(argv)

    fn = resolve(args.job)
    active = SparkSession.getActiveSession()
    spark = active or local_session("tablesmith", cores=args.cores, shuffle_partitions=args.cores,
                                    checkpoint_dir=args.checkpoints)
    if args.checkpoints and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoints)
    if args.output:
        spark.conf.set(OUTPUT_DIR_CONF, args.output)
    result = fn(spark, args.folder)
    if args.show > 0:
        result.show(args.show, truncate=False)
    else:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
