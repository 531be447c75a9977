"""Run one job and write its result: ``python -m terratitle <job> <tables_dir> <out_dir>``.

Under ``spark-submit`` the submitted session's settings apply; run directly, a
local session is started.  ``--list`` prints the job names.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from terratitle.plans import jobs


def job_names() -> list[str]:
    return sorted(
        n for n in dir(jobs)
        if not n.startswith("_") and callable(getattr(jobs, n)) and getattr(jobs, n).__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="terratitle", description=__doc__)
    parser.add_argument("job", nargs="?", help="job name, e.g. title_budget")
    parser.add_argument("tables_dir", nargs="?", help="folder with the raw tables as <name>.parquet")
    parser.add_argument("out_dir", nargs="?", help="new folder to write the result to as Parquet (must not exist)")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    parser.add_argument("--partitions", type=int, default=None, help="output files (default: as computed)")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if not (args.job and args.tables_dir and args.out_dir) or args.job not in job_names():
        parser.print_usage(sys.stderr)
        return 2
    active = SparkSession.getActiveSession()
    if active is None:
        from terratitle.session import local_session

        active = local_session(app=f"terratitle-{args.job}")
    result = getattr(jobs, args.job)(active, args.tables_dir)
    if args.partitions:
        result = result.repartition(args.partitions)
    result.write.parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
