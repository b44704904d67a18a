"""Run a named query over a table folder and write its result.

    python -m amicus.plans.run <query> <table folder> <output folder> [--format parquet|json|csv] [--work-dir <folder>]
    python -m amicus.plans.run --list

Every query function of the plan modules that takes ``(spark, folder)`` is available by name.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from amicus.plans import event_queries, graph_algorithms, graph_queries, profile_queries, refresh_jobs, text_jobs

MODULES = [graph_queries, profile_queries, graph_algorithms, event_queries, text_jobs, refresh_jobs]


def registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Query name to function, for every ``(spark, folder, ...)`` function of the plan modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(fn)
            params = list(signature.parameters)
            returns_frame = signature.return_annotation in ("DataFrame", DataFrame)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "folder"] and returns_frame \
                    and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="amicus.plans.run", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("query", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--work-dir", help="for stream queries: an earlier run's folder to continue from")
    parser.add_argument("--list", action="store_true", help="list the query names")
    args = parser.parse_args(argv)
    queries = registry()
    if args.list:
        print("\n".join(sorted(queries)))
        return
    if not (args.query and args.folder and args.output) or args.query not in queries:
        parser.error("give a known query name, a table folder and an output folder (see --list)")
    resumable = "work_dir" in inspect.signature(queries[args.query]).parameters
    if args.work_dir and not resumable:
        parser.error(f"{args.query} keeps no work folder")
    from amicus.session import get_session
    spark = get_session(f"amicus-{args.query}")
    options = {"work_dir": args.work_dir} if args.work_dir else {}
    result = queries[args.query](spark, args.folder, **options)
    writer = result.write.mode("errorifexists").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.output)


if __name__ == "__main__":
    main(sys.argv[1:])
