"""Archive files of any size, read in splits by several tasks.

A JSON array can't be cut anywhere, but no JSON string holds a line break, so every line
starts outside of strings.  The brackets of each line then say how deep the next one starts, a
running sum over lines and splits says how deep each line starts, and elements end at the commas of
depth one.  Only lines that can touch that depth are taken apart.

An array that stands on a single line is still read by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkstream.operators.archives import BOM, parse_archives
from inkstream.session import checkpoint_root

_STRING = r'"(?:[^"\\]++|\\.)*+"'
#: What a line has besides its brackets and commas.
_CONTENT = _STRING + r'|[^\[\]{},"]++'
_TOKEN = _STRING + r'|[\[\]{},"]|[^\[\]{},"]++'

_PLACE = ("split", "row", "nth")


def _carried(rows: DataFrame, amount: str, order: list[str], name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over all earlier rows of the file, whatever split they are in."""
    splits = rows.groupBy("path", "split").agg(F.sum(amount).alias("_sum"))
    earlier_splits = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    begins = splits.select("path", "split", F.coalesce(F.sum("_sum").over(earlier_splits), F.lit(0)).alias("_begin"))
    earlier = Window.partitionBy("path", "split").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    own = rows.withColumn("_own", F.coalesce(F.sum(amount).over(earlier), F.lit(0)))
    # One row per split, which the driver lists anyway to plan the scan.
    return own.join(F.broadcast(begins), ["path", "split"]).withColumn(name, F.col("_begin") + F.col("_own")).drop("_begin", "_own")


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _tokens(lines: DataFrame) -> DataFrame:
    """The lines in pieces, each with the ``depth`` that it starts at: whole lines from depth two on, else single tokens."""
    marks = F.regexp_replace("text", _CONTENT, "")
    opened, closed = _count(marks, "[{"), _count(marks, "]}")
    deep = _carried(lines.withColumn("net", opened - closed).withColumn("closed", closed), "net", ["row"], "start")
    near = F.col("start") - F.col("closed") <= 1
    pieces = deep.select(
        "path", "split", "row", "start",
        F.posexplode(F.when(near, F.regexp_extract_all("text", F.lit(_TOKEN), F.lit(0))).otherwise(F.array("text"))).alias("nth", "text"),
    )
    step = F.when(F.col("text").isin("[", "{"), 1).when(F.col("text").isin("]", "}"), -1).otherwise(0)
    earlier = Window.partitionBy("path", "split", "row").orderBy("nth").rowsBetween(Window.unboundedPreceding, -1)
    return pieces.withColumn("depth", F.col("start") + F.coalesce(F.sum(step).over(earlier), F.lit(0))).drop("start")


def _files(tokens: DataFrame) -> DataFrame:
    """Per file, the ``fault`` of its outermost level: nothing, or all but one array."""
    solid = F.trim(F.translate("text", "\t\r", "  ")) != ""
    begins, ends = (F.col("depth") == 0) & (F.col("text") == "["), (F.col("depth") == 1) & (F.col("text") == "]")
    stray = solid & ((F.col("depth") <= 0) & ~begins | (F.col("depth") == 1) & (F.col("text") == "}"))
    found = tokens.groupBy("path").agg(
        F.min_by(F.when(solid, F.col("text")), F.when(solid, F.struct(*_PLACE))).alias("first"),
        F.count_if(begins).alias("begins"), F.count_if(ends).alias("ends"), F.count_if(stray).alias("strays"),
    )
    whole = (F.col("begins") == 1) & (F.col("ends") == 1) & (F.col("strays") == 0)
    return found.select("path", F.when(F.col("first") != "[", "not_array").when(~F.coalesce(whole, F.lit(False)), "invalid").alias("fault"))


def unpack_archive_files(spark: SparkSession, folder: str, glob: str = "*.json") -> DataFrame:
    """The elements of every archive file under ``folder``, and one row with a ``reason`` per unreadable file.

    Columns: ``path``, ``position``, ``value`` and ``reason``, as :func:`inkstream.operators.archives.unpack_archives`
    gives for whole files.  A file that doesn't begin with ``[`` is ``not_array``; any other
    that isn't one JSON array is ``invalid``.  Spark passes over files without a byte.
    """
    checkpoint_root(spark)
    reader = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", glob)
    lines = reader.text(folder).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"), F.regexp_replace("value", f"^{BOM}", "").alias("text"),
    )
    tokens = _tokens(lines).checkpoint()
    border = (F.col("depth") == 1) & (F.col("text") == ",")
    placed = _carried(tokens.withColumn("border", border.cast("int")), "border", ["row", "nth"], "position")
    inside = (F.col("depth") > 1) | (F.col("depth") == 1) & ~F.col("text").isin(",", "]")
    # Lines stay apart, so that what a line break separates doesn't grow together.
    text = F.when(F.col("nth") == 0, F.concat(F.lit("\n"), "text")).otherwise(F.col("text"))
    elements = placed.groupBy("path", "position").agg(
        F.array_sort(F.collect_list(F.when(inside, F.struct(*_PLACE, text.alias("text"))))).alias("pieces")
    )
    content = F.concat(F.lit("["), F.array_join("pieces.text", ""), F.lit("]"))
    read = parse_archives(elements.select("path", "position", content.alias("content"))).select(
        "path", F.col("position").cast("int").alias("position"), F.coalesce("elements", F.lit(-1)).alias("found"), F.get("_elems", F.lit(0)).alias("value")
    ).checkpoint()
    # Nothing between two commas is a fault; nothing between the brackets is an empty array.
    counts = read.groupBy("path").agg(F.count_if(F.col("found") != 1).alias("bad"), F.max("position").alias("last"), F.min("found").alias("least"))
    broken = (F.col("bad") > 0) & ~((F.col("last") == 0) & (F.col("least") == 0))
    faults = _files(tokens).join(counts, "path", "left").select("path", F.coalesce("fault", F.when(broken, "invalid")).alias("reason"))
    rejected = faults.filter("reason is not null")
    kept = read.filter("found = 1").join(faults.filter("reason is null").drop("reason"), "path")
    return kept.select("path", "position", "value", F.lit(None).cast("string").alias("reason")).unionByName(
        rejected.select("path", F.lit(None).cast("int").alias("position"), F.lit(None).cast("string").alias("value"), "reason")
    )
