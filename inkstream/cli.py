"""Command-line entry for the three jobs, for ``spark-submit`` or ``python -m inkstream.cli``.

* ``filter-and-store``: stream the landing folder, keep keyword matches,
  preview each batch and upsert the latest article per id.
* ``headlines``: stream a topic from the earliest offset and print every
  article's headline.
* ``publish``: load archive files into a topic, one message per article keyed
  by its position, and write the receipts.
* ``compact-table`` and ``compact-store``: maintenance, so reads of the keyed
  article table and of the cell store stop growing with history.

Every path should be on storage the whole cluster shares.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="inkstream")
    sub = p.add_subparsers(dest="command", required=True)

    fs = sub.add_parser("filter-and-store", help="stream, filter, preview and upsert articles")
    fs.add_argument("--landing", required=True)
    fs.add_argument("--table", required=True)
    fs.add_argument("--quarantine", required=True)
    fs.add_argument("--preview")
    fs.add_argument("--keywords", nargs="*", default=["big", "data"])
    fs.add_argument("--reset", action="store_true", help="start a new table generation and checkpoint")
    fs.add_argument("--files-per-batch", type=int)
    fs.add_argument("--interval", type=int, default=0, help="seconds between batches; 0 processes what is there and stops")

    hl = sub.add_parser("headlines", help="print the headline of every message of a topic")
    hl.add_argument("--topic-log", required=True)
    hl.add_argument("--topic", default="news")
    hl.add_argument("--out", required=True)
    hl.add_argument("--checkpoint", required=True)
    hl.add_argument("--interval", type=int, default=0)

    pb = sub.add_parser("publish", help="publish archive files to a topic")
    pb.add_argument("--archives", required=True)
    pb.add_argument("--topic-log", required=True)
    pb.add_argument("--topic", default="news")
    pb.add_argument("--receipts", required=True)

    ct = sub.add_parser("compact-table", help="write a base of the keyed article table")
    ct.add_argument("--table", required=True)

    cs = sub.add_parser("compact-store", help="write the visible cells of a cell store to a new location")
    cs.add_argument("--cells", required=True, nargs="+")
    cs.add_argument("--out", required=True)
    return p


def _trigger(interval: int) -> tuple[str, str]:
    return ("interval", f"{interval} seconds") if interval > 0 else ("available_now", "3 seconds")


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"inkstream-{args.command}").getOrCreate()
    from inkstream.streaming import jobs

    if args.command == "filter-and-store":
        trigger, interval = _trigger(args.interval)
        sinks = jobs.FeedSinks(spark, args.table, args.quarantine, args.preview)
        q = jobs.filter_and_store(
            spark, args.landing, sinks, keywords=args.keywords, reset=args.reset,
            files_per_batch=args.files_per_batch, trigger=trigger, interval=interval,
        )
        q.awaitTermination()
    elif args.command == "compact-table":
        upto = jobs.article_table(spark, args.table).compact()
        print(f"base covers batches up to {upto}")
    elif args.command == "compact-store":
        from inkstream.sources.cell_store import compact, read_cells

        compact(read_cells(spark, *args.cells), args.out)
    elif args.command == "headlines":
        trigger, interval = _trigger(args.interval)
        q = jobs.stream_headlines(spark, args.topic_log, args.topic, args.out, args.checkpoint, trigger=trigger, interval=interval)
        q.awaitTermination()
    else:
        from inkstream.operators import archives as A
        from inkstream.sources.outcomes import write_apart
        from inkstream.sources.split_archives import unpack_archive_files
        from inkstream.sources.topic_log import TopicLog

        elements, rejected = write_apart(unpack_archive_files(spark, args.archives), f"{args.receipts}/elements")
        rejected.select("path", "reason").write.mode("errorifexists").parquet(f"{args.receipts}/rejected")
        receipts = TopicLog(spark, args.topic_log).publish(A.with_keys(elements).select("key", "value"), args.topic, counted=True)
        receipts.write.mode("errorifexists").parquet(f"{args.receipts}/receipts")
    return 0


if __name__ == "__main__":
    sys.exit(main())
