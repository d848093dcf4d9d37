"""Command line: run one query over a folder of Parquet tables.

    python -m tessera QUERY TABLES_DIR [--out PATH] [--show N] [--explain] [--master local[8]]

Without ``--out`` the first rows are printed; with it the result is written as Parquet.
Jobs that write side outputs put them under ``spark.checkpoint.dir`` (pass it with
``--conf spark.checkpoint.dir=...``; local runs get a temporary folder).
"""

from __future__ import annotations

import argparse
import inspect

from tessera.jobs import ledger, streams, taxi, weblogs, zone_graph
from tessera.session import build_session

JOB_MODULES = (taxi, ledger, zone_graph, weblogs, streams)


def available() -> dict:
    """Every runner ``fn(spark, root, ...)`` defined in the job modules, by name."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if not inspect.isfunction(fn) or name.startswith("_") or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv=None) -> None:
    jobs = available()
    parser = argparse.ArgumentParser(prog="tessera", description="Run one query over a folder of Parquet tables.")
    parser.add_argument("query", choices=sorted(jobs))
    parser.add_argument("tables_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--explain", action="store_true", help="print the formatted physical plan instead of running")
    parser.add_argument("--master")
    parser.add_argument("--conf", action="append", default=[], help="key=value session setting")
    parser.add_argument("--table", action="append", default=[],
                        help="name=path: read one table from a file, folder or glob (CSV when the path ends in .csv)")
    args = parser.parse_args(argv)
    conf = dict(item.split("=", 1) for item in args.conf)
    for item in args.table:
        name, path = item.split("=", 1)
        conf[f"tessera.table.{name}.path"] = path
    spark = build_session(args.master, conf=conf)
    try:
        df = jobs[args.query](spark, args.tables_dir)
        if args.explain:
            df.explain("formatted")
        elif args.out:
            df.write.mode("errorifexists").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
