"""Run one job, or load HR CSV files, from the command line.

    python -m lakeshore <job> <tables_dir> [--out PATH] [--show N] [--master URL]
    python -m lakeshore load FILE... --table PATH --export DIR --quarantine PATH

``load`` cleans the files, writes bad values to the quarantine table and the
cleaned rows to one CSV file, appends them to the warehouse table and prints a
line per file. Any failed step ends it with an error, before anything is
appended.

Without ``--out`` the first rows are shown; with it the result is written as
Parquet to a new folder ``PATH`` (which must not exist). ``python -m
lakeshore --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import logging
import sys

from lakeshore.plans import jobs


def load(argv: list[str]) -> int:
    """Load CSV files into a warehouse table; see the module's description."""
    parser = argparse.ArgumentParser(prog="lakeshore load", description=load.__doc__)
    parser.add_argument("files", nargs="+")
    parser.add_argument("--table", required=True)
    parser.add_argument("--export", required=True)
    parser.add_argument("--quarantine", required=True)
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.WARNING, format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("lakeshore").setLevel(logging.INFO)
    from lakeshore.plans.hr_cleaning import hr_file_objects, load_hr_files
    from lakeshore.session import build_session, run_dir

    spark = build_session("lakeshore-load", master=args.master)
    report = load_hr_files(hr_file_objects(spark, args.files), args.table, args.export,
                           args.quarantine, run_dir(spark, "load"))
    for row in report.orderBy("name").toLocalIterator():
        print(f"{row.name}\t{row.status}\t{row.n_rows} rows\t{row.n_bad} bad values")
    return 0


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["load"]:
        return load(argv[1:])
    parser = argparse.ArgumentParser(prog="lakeshore", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; see --list")
    logging.basicConfig(level=logging.WARNING, format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("lakeshore").setLevel(logging.INFO)
    from lakeshore.session import build_session

    spark = build_session(f"lakeshore-{args.job}", master=args.master)
    result = registry[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
