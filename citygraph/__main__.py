"""Run one job over a folder of tables: ``python -m citygraph <job> <tables> [--out <folder>]``.

Jobs are the functions of ``citygraph.plans`` that take a session and a table folder, named as in
the README (``extract_cities``, ``refresh_snapshot``, ``coverage_report`` ...). The result is written
as parquet to ``--out`` when given; otherwise its row count and first rows are printed. Under
``spark-submit`` the cluster's session settings apply; ``--master`` is for local runs.
"""

from __future__ import annotations

import argparse
import inspect

from citygraph.plans import documents, graph, jobs, quality, replies, reports, snapshots, streams
from citygraph.session import build_session

MODULES = (graph, replies, reports, snapshots, quality, documents, jobs, streams)
NOT_JOBS = {"write_city_table", "assemble_from_files", "export", "refresh", "publish", "rollback",
            "ingest", "merged_rows", "quarantine_reason"}


def available_jobs() -> dict:
    found = {}
    for mod in MODULES:
        for name, f in inspect.getmembers(mod, inspect.isfunction):
            if f.__module__ == mod.__name__ and not name.startswith("_") and name not in NOT_JOBS:
                found[name] = f
    return found


def main(argv: list[str] | None = None) -> None:
    found = available_jobs()
    parser = argparse.ArgumentParser(prog="citygraph", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(found))
    parser.add_argument("tables", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="folder to write the result to as parquet")
    parser.add_argument("--store", dest="store_dir", help="folder of the snapshot store, kept between runs")
    parser.add_argument("--documents", help="folder for exported documents and their manifest")
    parser.add_argument("--master", help="Spark master for a local run, such as local[8]")
    parser.add_argument("--shuffle-partitions", type=int)
    args = parser.parse_args(argv)
    folders = {name: getattr(args, name) for name in ("store_dir", "documents") if getattr(args, name)}
    unknown = folders.keys() - inspect.signature(found[args.job]).parameters.keys()
    if unknown:
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    spark = build_session(f"citygraph-{args.job}", args.master, args.shuffle_partitions)
    result = found[args.job](spark, args.tables, **folders)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        print(result.count())
        result.show(20, truncate=60)


if __name__ == "__main__":
    main()
