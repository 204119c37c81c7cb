"""Command line: run one catalogue job over a folder of tables.

    python -m tickertape list
    python -m tickertape JOB DATA_DIR [--out PATH] [--show N] [--local CORES]

Under spark-submit the job uses the cluster's session; `--local` starts a local one.
With `--out` the result is written as Parquet, otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from tickertape.plans import catalog


def jobs() -> dict:
    """Catalogue jobs: public functions of (spark, data_dir) defined in the catalogue."""
    found = {}
    for name, fn in vars(catalog).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != catalog.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
            found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tickertape", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder of Parquet tables")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--local", type=int, metavar="CORES", help="start a local session with this many cores")
    args = parser.parse_args(argv)

    available = jobs()
    if args.job == "list":
        for name, fn in sorted(available.items()):
            print(f"{name:32s} {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR; try 'list'")

    if args.local:
        from tickertape.session import local_session

        spark = local_session(args.local)
    else:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName(f"tickertape-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
