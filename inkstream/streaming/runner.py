"""Starting micro-batch queries with the triggers the jobs support."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start(
    stream: DataFrame,
    process,
    checkpoint: str,
    trigger: str = "available_now",
    interval: str = "3 seconds",
    name: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``process(batch_df, batch_id)`` for every micro-batch of ``stream``.

    ``trigger="available_now"`` processes everything present at start, in as
    many batches as the source's rate limit asks for, then stops by itself.
    ``trigger="interval"`` runs a batch every ``interval`` until stopped.
    """
    w = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        w = w.queryName(name)
    if trigger == "available_now":
        w = w.trigger(availableNow=True)
    elif trigger == "interval":
        w = w.trigger(processingTime=interval)
    else:
        raise ValueError("trigger must be 'available_now' or 'interval'")
    return w.start()
