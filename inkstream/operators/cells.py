"""The keyed article store as versioned cells ``(row_key, family, qualifier, value, version)``.

An article is two cells under its id, ``main:Title`` and ``main:Text``.  Older
versions stay until compaction; the visible value of a cell is its latest
version.  All reads are grouped aggregations keyed by ``row_key`` (partial on
the map side, so a hot row key does not skew a task).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkstream.functions.codecs import utf8_text
from inkstream.operators.latest import latest_by_key
from inkstream.operators.running import with_neighbours

FAMILY = "main"
COLUMN_QUALIFIERS = (("title", "Title"), ("text", "Text"))


def to_cells(
    articles: DataFrame, key: str = "id", family: str = FAMILY, mapping=COLUMN_QUALIFIERS
) -> DataFrame:
    """Two cells per writable article: ``(id, main, Title, title)`` and ``(id, main, Text, text)``.

    Rows with a NULL or empty key or a NULL value cannot be written and give no
    cells.  Rows are not deduplicated.
    """
    ok = F.col(key).isNotNull() & (F.col(key) != "")
    for column, _ in mapping:
        ok = ok & F.col(column).isNotNull()
    cells = F.array(
        *[F.struct(F.lit(q).alias("qualifier"), F.col(c).alias("value")) for c, q in mapping]
    )
    return articles.filter(ok).select(
        F.col(key).alias("row_key"), F.lit(family).alias("family"), F.inline(cells)
    )


def visible_cells(cells: DataFrame) -> DataFrame:
    """The latest version of every ``(row_key, family, qualifier)``."""
    return latest_by_key(cells, ["row_key", "family", "qualifier"], ["version"], ["value", "version"])


def store_rows(cells: DataFrame, family: str = FAMILY) -> DataFrame:
    """One row per article: visible ``main:Title`` and ``main:Text`` decoded, and ``updated``."""
    main = cells.filter((F.col("family") == family) & F.col("qualifier").isin("Title", "Text"))
    title = F.max_by(F.when(F.col("qualifier") == "Title", F.col("value")),
                     F.when(F.col("qualifier") == "Title", F.col("version")))
    text = F.max_by(F.when(F.col("qualifier") == "Text", F.col("value")),
                    F.when(F.col("qualifier") == "Text", F.col("version")))
    return main.groupBy(F.col("row_key").alias("id")).agg(
        utf8_text(title).alias("title"),
        utf8_text(text).alias("text"),
        F.max("version").alias("updated"),
    )


def scan_columns(cells: DataFrame, columns: Sequence[str] = ("main:Title",), names=None) -> DataFrame:
    """Visible values of the requested ``family:qualifier`` columns, rows in row-key byte order.

    Only cells of the requested columns are read; a missing column gives NULL.
    Strings compare by UTF-8 bytes in Spark, which is the row-key order.
    """
    if names is None:
        names = [c.split(":", 1)[1].lower() for c in columns]
    cond = F.lit(False)
    for c in columns:
        fam, qual = c.split(":", 1)
        cond = cond | ((F.col("family") == fam) & (F.col("qualifier") == qual))
    wanted = cells.filter(cond)
    aggs = []
    for c, name in zip(columns, names):
        fam, qual = c.split(":", 1)
        hit = (F.col("family") == fam) & (F.col("qualifier") == qual)
        aggs.append(utf8_text(F.max_by(F.when(hit, F.col("value")), F.when(hit, F.col("version")))).alias(name))
    return wanted.groupBy("row_key").agg(*aggs).orderBy("row_key")


def upsert_changes(store: DataFrame, latest: DataFrame) -> DataFrame:
    """Classify each incoming id against the stored rows: insert, update or unchanged.

    ``store`` is :func:`store_rows` output and ``latest`` the winning ``(id,
    title, text, lines)`` per id.  Both sides are keyed by ``id``.
    """
    s = store.select("id", F.col("title").alias("s_title"), F.col("text").alias("s_text"), F.lit(True).alias("_in"))
    j = latest.join(s, "id", "left")
    change = (
        F.when(F.col("_in").isNull(), "insert")
        .when(F.col("title").eqNullSafe(F.col("s_title")) & F.col("text").eqNullSafe(F.col("s_text")), "unchanged")
        .otherwise("update")
    )
    return j.select("id", change.alias("change"), F.col("lines").cast("long"))


def whole_writes(cells: DataFrame, family: str = FAMILY) -> DataFrame:
    """Per article, its newest title and text that were written together, if it has any.

    Columns: id, title, text, ``version`` (all NULL if Title and Text never came in one write as valid UTF-8)
    and ``rolled_back``, true when a later write has only one of them or bytes that aren't UTF-8.
    """
    main = cells.filter((F.col("family") == family) & F.col("qualifier").isin("Title", "Text"))
    valid = F.when(F.is_valid_utf8(F.col("value").cast("string")), F.col("value").cast("string"))
    written = [F.max(F.when(F.col("qualifier") == q, valid)).alias(c) for c, q in COLUMN_QUALIFIERS]
    writes = main.groupBy(F.col("row_key").alias("id"), "version").agg(*written)
    whole = F.when(F.col("title").isNotNull() & F.col("text").isNotNull(), F.col("version"))
    newest = writes.groupBy("id").agg(
        F.max_by(F.struct("title", "text"), whole).alias("_write"), F.max(whole).alias("_whole"), F.max("version").alias("_last")
    )
    return newest.select(
        "id", "_write.title", "_write.text", F.col("_whole").alias("version"), (F.col("_last") > F.col("_whole")).alias("rolled_back")
    )


def rolled_back_cells(cells: DataFrame, writes: DataFrame, family: str = FAMILY) -> DataFrame:
    """``cells`` without the Title and Text cells that are newer than the article's newest whole write.

    Older versions, other cells and articles that were never written whole stay as they are.
    """
    newest = writes.filter("rolled_back").select(F.col("id").alias("row_key"), F.col("version").alias("_whole"))
    later = (F.col("family") == family) & F.col("qualifier").isin("Title", "Text") & (F.col("version") > F.col("_whole"))
    return cells.join(newest, "row_key", "left").filter(~F.coalesce(later, F.lit(False))).select(*cells.columns)


def store_timeline(cells: DataFrame, family: str = FAMILY) -> DataFrame:
    """Every state each article has had: id, valid_from, valid_to, title and text.

    A state begins at each version of the article's Title or Text cell and lasts until the next one;
    ``valid_to`` is NULL for the newest.  A write of one cell keeps the other's value, which is NULL
    before its first.
    """
    main = cells.filter((F.col("family") == family) & F.col("qualifier").isin("Title", "Text"))
    written = [F.max(F.when(F.col("qualifier") == q, F.col("value"))).alias(c) for c, q in COLUMN_QUALIFIERS]
    states = main.groupBy(F.col("row_key").alias("id"), F.col("version").alias("valid_from")).agg(*written)
    kept = {f"last_{c}": F.when(F.col(c).isNotNull(), F.struct("valid_from", c)) for c, _ in COLUMN_QUALIFIERS}
    seen = with_neighbours(states, ["id"], ["valid_from"], before=kept, after={"valid_to": F.col("valid_from")})
    value = [utf8_text(F.coalesce(c, f"last_{c}.{c}")).alias(c) for c, _ in COLUMN_QUALIFIERS]
    return seen.select("id", "valid_from", "valid_to", *value)
