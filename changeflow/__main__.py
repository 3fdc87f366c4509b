"""Command line: run one job over a folder of log tables.

    python -m changeflow JOB TABLES_DIR [--out PATH] [--format parquet] [--show N]
    python -m changeflow STREAM_JOB TABLES_DIR [--state PATH] [--every "10 seconds"] [--from-kafka --kafka-servers HOSTS]
    python -m changeflow --list
"""

from __future__ import annotations

import argparse
import sys

from .plans import audit, balances, enrichment, erasure, preferences, profiles, words
from .session import build_session
from .sources.logs import read_log
from .sources.sinks import write_records
from .streaming import jobs as streaming

MODULES = (words, balances, preferences, profiles, enrichment, erasure, audit, streaming)

# Helpers that share the (spark, tables_dir) shape but are not jobs.
NOT_JOBS = {"all_logs", "records", "timed_records", "transactions", "timed_transactions", "users", "timed_users",
            "purchases", "timed_purchases", "asof_enriched", "settled_enriched", "final_profiles", "follow"}


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or name in NOT_JOBS or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            code = getattr(fn, "__code__", None)
            if code and code.co_varnames[:2] == ("spark", "tables_dir"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="changeflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", help="output format, or 'kafka' to publish to the topic named by --out")
    parser.add_argument("--kafka-servers", help="kafka.bootstrap.servers for --format kafka and --from-kafka")
    parser.add_argument("--from-kafka", action="store_true", help="a streaming job reads live topics, named like the logs, instead of TABLES_DIR")
    parser.add_argument("--show", type=int, default=0)
    parser.add_argument("--state", help="folder that keeps a streaming job's progress; the same folder resumes it")
    parser.add_argument("--every", help="a streaming job keeps running and reads new records this often, until interrupted")
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    known = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(known)))
        return 0
    if args.job not in known or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir")
    given = {"root": args.state, "every": args.every, "source": args.from_kafka}
    given = {name: value for name, value in given.items() if value}
    if given and known[args.job].__module__ != streaming.__name__:
        parser.error(f"{args.job} is no streaming job")
    spark = build_session(args.master)
    if args.from_kafka:
        server = {"kafka.bootstrap.servers": args.kafka_servers, "startingOffsets": "earliest"}
        given["source"] = lambda name: read_log(spark, "", stream=True, fmt="kafka", options=server | {"subscribe": name})
    df = known[args.job](spark, args.tables_dir, **given)
    if args.out:
        options = {"kafka.bootstrap.servers": args.kafka_servers} if args.format == "kafka" else {}
        write_records(df, args.out, fmt=args.format, options=options)
    if args.show:
        df.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(df.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
