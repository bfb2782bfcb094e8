"""Build small landing folders for stream tests."""

from __future__ import annotations

import datetime as dt
import os

from inkstream.schemas import FEED_LINE


def article_line(i, text, title=None, extra=None):
    import json

    d = {"id": i, "title": title if title is not None else f"title of {i}", "text": text}
    d.update(extra or {})
    return json.dumps(d)


def land(spark, landing: str, files: list[list[tuple[int, str]]], start: int = 0) -> None:
    """Write each inner list as one landing file; file k arrives before file k+1."""
    base = dt.datetime(2026, 3, 1)
    for k, lines in enumerate(files, start=start):
        source = f"feed/file-{k:03d}.jsonl"
        # A redelivery is an exact copy: it keeps the first delivery's arrival time.
        first = {}
        for j, (lid, _) in enumerate(lines):
            first.setdefault(lid, j)
        rows = [(lid, base + dt.timedelta(minutes=k, seconds=first[lid]), source, v) for lid, v in lines]
        spark.createDataFrame(rows, FEED_LINE).coalesce(1).write.mode("append").partitionBy("source").parquet(landing)
        for root, _, names in os.walk(landing):
            if root.endswith("file-%03d.jsonl" % k):
                for n in names:
                    t = 1_767_225_600 + k
                    os.utime(os.path.join(root, n), (t, t))
