"""Command-line entry points for batch jobs and streams.

    python -m perpwatch.cli features  --tables DIR --out PATH [--start T] [--end T]
    python -m perpwatch.cli rebuild   --tables DIR --out PATH --as-of T [--lookback 3]
    python -m perpwatch.cli evaluate  --tables DIR --log PATH --as-of T [--rules FILE]
    python -m perpwatch.cli replay    --tables DIR --out PATH [--start T] [--end T] [--log PATH] [--rules FILE]
    python -m perpwatch.cli ingest    --frames DIR --root PATH [--check-trades]
    python -m perpwatch.cli compact   --root PATH
    python -m perpwatch.cli snapshots --quotes DIR --root PATH

Times are UTC, e.g. ``2026-03-02 12:00:30``. Tables are read from ``DIR/<name>.parquet``; ``--rules`` takes a YAML rule
file instead of the rule table. ``ingest`` and ``snapshots`` run until they are stopped and go on where they stopped.
"""

from __future__ import annotations

import argparse
import json

from perpwatch.operators import features as FE
from perpwatch.operators import rules as RU
from perpwatch.plans.features import build_features_job, rebuild_recent_job
from perpwatch.plans.rules import evaluate_pass, read_events
from perpwatch.schemas import RAW_BOOK_L1
from perpwatch.session import get_session
from perpwatch.sources.frames import read_frames
from perpwatch.sources.rule_files import read_rule_file
from perpwatch.sources.rules import RuleSettings
from perpwatch.sources.sinks import append_new_events, exists, overwrite_partitions
from perpwatch.sources.tables import read_table
from perpwatch.streaming.ingest import compact_tables, start_ingest_stream
from perpwatch.streaming.latest import start_latest_stream
from perpwatch.streaming.snapshots import start_snapshots
from perpwatch.streaming.trade_check import check_batch


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="perpwatch")
    parser.add_argument("--master", default=None, help="Spark master; the cluster's default when omitted")
    sub = parser.add_subparsers(dest="job", required=True)

    features = sub.add_parser("features", help="minute features of the quotes in [start, end)")
    features.add_argument("--tables", required=True)
    features.add_argument("--out", required=True)
    features.add_argument("--start")
    features.add_argument("--end")

    rebuild = sub.add_parser("rebuild", help="recompute the last closed minutes and upsert them")
    rebuild.add_argument("--tables", required=True)
    rebuild.add_argument("--out", required=True, help="feature table to upsert into")
    rebuild.add_argument("--as-of", required=True)
    rebuild.add_argument("--lookback", type=int, default=3)

    evaluate = sub.add_parser("evaluate", help="one rule pass with cool-off against an event log, appended to it")
    evaluate.add_argument("--tables", required=True)
    evaluate.add_argument("--log", required=True)
    evaluate.add_argument("--as-of", required=True)
    evaluate.add_argument("--rules")

    replay = sub.add_parser("replay", help="replay 30-second rule passes over stored features")
    replay.add_argument("--tables", required=True)
    replay.add_argument("--out", required=True)
    replay.add_argument("--start")
    replay.add_argument("--end")
    replay.add_argument("--log", help="event log whose events before --start count for the cool-off")
    replay.add_argument("--rules")

    ingest = sub.add_parser("ingest", help="normalise frames as they land into raw tables under a folder")
    ingest.add_argument("--frames", required=True)
    ingest.add_argument("--root", required=True)
    ingest.add_argument("--check-trades", action="store_true", help="report trades outside the quote standing at their time")

    compact = sub.add_parser("compact", help="merge the small files that ingest leaves; prints replaced folders to remove later")
    compact.add_argument("--root", required=True)

    snapshots = sub.add_parser("snapshots", help="a health snapshot of all markets every minute")
    snapshots.add_argument("--quotes", required=True, help="folder in which quote files land")
    snapshots.add_argument("--root", required=True)

    args = parser.parse_args(argv)
    spark = get_session(args.master)
    if args.job == "features":
        rows = build_features_job(spark, read_table(spark, args.tables, "raw_book_l1"), args.out,
                                  args.start, args.end).count()
        print(json.dumps({"feature_rows": rows, "table": args.out}))
    elif args.job == "rebuild":
        if not exists(spark, args.out):
            overwrite_partitions(FE.dedupe_features(read_table(spark, args.tables, "features_1m"))
                                 .drop("id"), args.out)
        rows = rebuild_recent_job(spark, read_table(spark, args.tables, "raw_book_l1"), args.out, args.as_of,
                                  args.lookback).count()
        print(json.dumps({"feature_rows": rows, "table": args.out}))
    elif args.job == "evaluate":
        settings, rules = rules_of(spark, args)
        _, summary = evaluate_pass(spark, read_table(spark, args.tables, "features_1m"), rules, args.log, args.as_of, settings=settings)
        print(json.dumps({k: str(v) for k, v in summary.items()}))
    elif args.job == "replay":
        settings, rules = rules_of(spark, args)
        events = RU.replay_rules(read_table(spark, args.tables, "features_1m"), rules, settings, start=args.start, end=args.end,
                                 prior_events=read_events(spark, args.log) if args.log else None)
        print(json.dumps({"events_appended": append_new_events(spark, events, args.out), "table": args.out}))
    elif args.job == "ingest":
        frames = read_frames(spark, args.frames, streaming=True)
        after = check_batch(f"{args.root}/trade_check") if args.check_trades else None
        start_ingest_stream(frames, args.root, after=after).awaitTermination()
    elif args.job == "compact":
        print(json.dumps({"replaced": compact_tables(spark, args.root)}))
    else:
        quotes = spark.readStream.schema(RAW_BOOK_L1).parquet(args.quotes)
        start_latest_stream(quotes, f"{args.root}/latest")
        start_snapshots(spark, f"{args.root}/latest", args.root)
        spark.streams.awaitAnyTermination()


def rules_of(spark, args):
    """Settings and rules of the rule file, or the stored rules with the default settings."""
    return read_rule_file(spark, args.rules) if args.rules else (RuleSettings(), read_table(spark, args.tables, "risk_rules"))


if __name__ == "__main__":
    main()
