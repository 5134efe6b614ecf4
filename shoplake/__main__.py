"""Command line: run a lake job or a query.

    python -m shoplake ingest      --landing PATH --lake PATH
    python -m shoplake ingest-app  --landing PATH --lake PATH
    python -m shoplake gold        --lake PATH
    python -m shoplake end-to-end  --source PATH --lake PATH
    python -m shoplake stream      --landing PATH --lake PATH --checkpoint PATH [--files-per-batch N]
    python -m shoplake query NAME  --tables PATH [--out PATH]

Under ``spark-submit`` the cluster's settings apply; otherwise a local session
with the recommended settings is started.
"""

from __future__ import annotations

import argparse
from datetime import datetime, timezone

from shoplake import queries
from shoplake.plans import jobs
from shoplake.session import build_session
from shoplake.streaming.ingest import stream_events_to_silver


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shoplake")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("ingest", "ingest-app"):
        p = sub.add_parser(name)
        p.add_argument("--landing", required=True)
        p.add_argument("--lake", required=True)
    p = sub.add_parser("gold")
    p.add_argument("--lake", required=True)
    p = sub.add_parser("end-to-end")
    p.add_argument("--source", required=True)
    p.add_argument("--lake", required=True)
    p = sub.add_parser("stream")
    p.add_argument("--landing", required=True)
    p.add_argument("--lake", required=True)
    p.add_argument("--checkpoint", required=True)
    p.add_argument("--files-per-batch", type=int, default=None)
    p = sub.add_parser("query")
    p.add_argument("name", choices=sorted(n for n in queries.__all__ if not n.startswith("_")))
    p.add_argument("--tables", required=True)
    p.add_argument("--out", default=None, help="write the result as Parquet here instead of showing it")
    args = parser.parse_args(argv)

    spark = build_session()
    run_at = datetime.now(timezone.utc)
    if args.command in ("ingest", "ingest-app"):
        job = jobs.ingest_raw_to_silver if args.command == "ingest" else jobs.ingest_json_lines_to_silver
        counts: dict[str, int] = {}
        job(spark, args.landing, args.lake, run_at, counts)
        print("\n".join(f"{status}: {n} rows" for status, n in counts.items()))
    elif args.command == "gold":
        paths = jobs.lake_paths(args.lake)
        jobs.build_gold_tables(spark, paths["silver"], f"{args.lake.rstrip('/')}/gold").show()
    elif args.command == "end-to-end":
        jobs.run_end_to_end(spark, args.source, args.lake, run_at).orderBy("date").show(100)
    elif args.command == "stream":
        stream_events_to_silver(spark, args.landing, args.lake, args.checkpoint, args.files_per_batch)
    else:
        result = getattr(queries, args.name)(spark, args.tables)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(20, truncate=False)


if __name__ == "__main__":
    main()
