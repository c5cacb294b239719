"""Command line: run one job over a folder of input tables.

    python -m outagelink discover_accounts /data/tables --warehouse /shared/outagelink
    python -m outagelink refresh_accounts /data/tables --run-ts 2026-09-10T00:00:00
    python -m outagelink discover_accounts /data/tables --city Alamo --city Danville --key-mode null_aware --dedupe
    python -m outagelink --list

The job's result is written as Parquet to ``--output`` when given, otherwise
its row count and first rows are printed.  Tables a job maintains (seeds,
accounts) are written under ``--warehouse`` (default: the checkpoint folder).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from . import address_jobs, jobs, staged_jobs
from .functions.keys import NULL_AWARE, STRICT
from .operators.matching import ANY, CITY, CITY_ZIP
from .session import build_session
from .streaming import jobs as stream_jobs

_SKIP = {"Cities", "read_table", "table_path", "run_timestamp", "order_top", "report_totals", "stored_accounts"}


def available() -> dict:
    """Every job runnable from the command line, by name."""
    found = {}
    for module in (jobs, address_jobs, staged_jobs, stream_jobs):
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or name in _SKIP or not callable(fn):
                continue
            if getattr(fn, "__module__", None) == module.__name__:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Run one job (or list them) from command-line arguments."""
    parser = argparse.ArgumentParser(prog="outagelink", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--warehouse", default=None, help="folder for the tables jobs write")
    parser.add_argument("--checkpoint-dir", default=None, help="shared folder for lineage cuts")
    parser.add_argument("--run-ts", default=None, help="as-of time of the run (ISO format; default: now)")
    parser.add_argument("--output", default=None, help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    choices = parser.add_argument_group("choices of single jobs")
    choices.add_argument("--city", dest="cities", action="append", help="limit the run to this city (may be repeated)")
    choices.add_argument("--key-mode", choices=[STRICT, NULL_AWARE], help="how lookup keys treat missing street parts")
    choices.add_argument("--match", choices=[ANY, CITY, CITY_ZIP], help="what a premise must share with its address")
    choices.add_argument("--dedupe", action="store_const", const=True, help="keep one account for each premise")
    choices.add_argument("--no-reset", dest="reset", action="store_const", const=False, help="leave other statuses as they are")
    choices.add_argument("--url", help="address of the service that requests go to, up to the key")
    args = parser.parse_args(argv)

    known = available()
    if args.list or not args.job:
        for name in sorted(known):
            doc = (known[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in known or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing tables folder")

    chosen = {k: v for k in ("cities", "key_mode", "match", "dedupe", "reset", "url") if (v := getattr(args, k)) is not None}
    if unknown := chosen.keys() - inspect.signature(known[args.job]).parameters.keys():
        parser.error(f"{args.job} has no choice of {', '.join(sorted(unknown))}")

    conf = {"outagelink.run_ts": args.run_ts or dt.datetime.now().isoformat(timespec="seconds")}
    if args.warehouse:
        conf["outagelink.warehouse"] = args.warehouse
    if args.checkpoint_dir:
        conf["spark.checkpoint.dir"] = args.checkpoint_dir
    spark = build_session(args.master, **conf)
    result = known[args.job](spark, args.tables, **chosen)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
        print(f"wrote {args.output}")
    else:
        print(f"{result.count()} rows")
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
