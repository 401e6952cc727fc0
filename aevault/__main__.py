"""Run one named query over a folder of raw report tables.

    python -m aevault QUERY FOLDER [--rows N] [--out PATH]

Prints the first rows, or writes all rows as Parquet to ``--out``. ``python -m aevault
--list`` lists the queries.
"""

from __future__ import annotations

import argparse
import inspect
import sys
import tempfile

from aevault import runs
from aevault.session import local_session


def available() -> dict:
    return {n: f for n, f in inspect.getmembers(runs, inspect.isfunction) if f.__module__ == runs.__name__ and not n.startswith("_")}


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m aevault", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--warehouse", help="catalog warehouse folder (default: a new folder under /tmp)")
    args = parser.parse_args(argv)
    queries = available()
    if args.list or not args.query:
        print("\n".join(sorted(queries)))
        return 0
    if args.query not in queries or not args.folder:
        parser.error(f"unknown query {args.query!r} or missing folder")
    warehouse = args.warehouse or tempfile.mkdtemp(prefix="aevault-")
    spark = local_session(warehouse_dir=f"{warehouse}/warehouse", checkpoint_dir=f"{warehouse}/checkpoints")
    df = queries[args.query](spark, args.folder)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.rows, truncate=60)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
