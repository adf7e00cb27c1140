"""Run one job and write its result.

    python -m loomspark JOB TABLES_DIR OUTPUT [--format parquet] [--master local[8]]

On a cluster, ship the package and submit this file:

    spark-submit --py-files loomspark.zip \\
        --conf spark.checkpoint.dir=hdfs:///shared/checkpoints \\
        loomspark/__main__.py enrich_events /data/activity /data/out/enriched
"""

from __future__ import annotations

import argparse
import sys

from loomspark.jobs import JOBS
from loomspark.session import build_session


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and write its result; returns the exit code."""
    parser = argparse.ArgumentParser(prog="loomspark", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir", help="folder holding the application's tables")
    parser.add_argument("output", help="where to write the job's result")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"loomspark-{args.job}", master=args.master)
    result = JOBS[args.job](spark, args.tables_dir)
    result.write.format(args.format).mode("errorifexists").save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
