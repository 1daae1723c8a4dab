"""Command line: list jobs, run one over a table folder, print or write its result.

    python -m runwright list
    python -m runwright show fleet_failure_triage /data/ci
    python -m runwright write audit_workflow_corpus /data/ci /out/verdicts

``write`` stores the result as a new version folder under the job's name in the output path.
The session comes from the environment (spark-submit settings) or runs
locally when none is configured.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from runwright.plans import agent, composite, fleet, operations, runs, streams


def jobs() -> dict:
    """Every job taking (spark, tables_dir), by name."""
    found = {}
    for mod in (runs, fleet, agent, composite, operations, streams):
        for name, f in inspect.getmembers(mod, inspect.isfunction):
            if f.__module__ == mod.__name__ and not name.startswith("_") and \
                    list(inspect.signature(f).parameters)[:2] == ["spark", "tables_dir"]:
                found[name] = f
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="runwright")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the jobs")
    show = sub.add_parser("show", help="print the first rows of a job's result")
    show.add_argument("job")
    show.add_argument("tables_dir")
    show.add_argument("--rows", type=int, default=20)
    write = sub.add_parser("write", help="write a job's result as a new Parquet version")
    write.add_argument("job")
    write.add_argument("tables_dir")
    write.add_argument("out_dir")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.cmd == "list":
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; see 'python -m runwright list'", file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    from runwright.session import DEFAULT_CONF, build_session, release
    spark = SparkSession.getActiveSession() or build_session(conf=DEFAULT_CONF)
    df = registry[args.job](spark, args.tables_dir)
    if args.cmd == "show":
        df.show(args.rows, truncate=80)
    else:
        from runwright.sources.sinks import write_version
        print(write_version(spark, args.out_dir, {args.job: df})[args.job])
    release(spark)
    return 0


if __name__ == "__main__":
    sys.exit(main())
