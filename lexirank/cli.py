"""Command line for the file-to-file index jobs.

    python -m lexirank build-index INPUT OUTPUT [--counts PATH] [--shards N]
    python -m lexirank count-files INPUT OUTPUT
    python -m lexirank rank-counts INPUT OUTPUT [--quarantine PATH] [--strict]
    python -m lexirank merge-runs INPUT OUTPUT [--quarantine PATH]

INPUT is a comma-separated list of files, folders or globs.  A missing
argument is a usage error (exit status 2); an existing output path fails the
job before any work is done.  Run it with ``spark-submit`` on a cluster, or
directly for a local session.
"""

from __future__ import annotations

import argparse
import sys

from lexirank.plans import jobs
from lexirank.session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lexirank", description="Frequency-ranked inverted index jobs.")
    sub = parser.add_subparsers(dest="command", required=True)

    build = sub.add_parser("build-index", help="text files -> ranked index report")
    build.add_argument("input")
    build.add_argument("output")
    build.add_argument("--counts", help="also write the per-(word, file) counts here as count files")
    build.add_argument("--shards", type=int, help="write this many sorted shards instead of one ordered report")

    count = sub.add_parser("count-files", help="text files -> count files")
    count.add_argument("input")
    count.add_argument("output")

    rank = sub.add_parser("rank-counts", help="count files -> ranked index report")
    rank.add_argument("input")
    rank.add_argument("output")
    rank.add_argument("--quarantine", help="write malformed lines here (Parquet)")
    rank.add_argument("--strict", action="store_true", help="fail on the first malformed line")

    merge = sub.add_parser("merge-runs", help="count files of many runs -> one summed count output")
    merge.add_argument("input")
    merge.add_argument("output")
    merge.add_argument("--quarantine", help="write malformed lines here (Parquet)")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(f"lexirank {args.command}")
    if args.command == "build-index":
        jobs.build_index(spark, args.input, args.output, counts_path=args.counts, shards=args.shards)
    elif args.command == "count-files":
        jobs.count_files_job(spark, args.input, args.output)
    elif args.command == "rank-counts":
        jobs.rank_counts_job(spark, args.input, args.output, quarantine=args.quarantine, strict=args.strict)
    elif args.command == "merge-runs":
        jobs.merge_count_runs(spark, args.input, args.output, quarantine=args.quarantine)
    return 0


if __name__ == "__main__":
    sys.exit(main())
