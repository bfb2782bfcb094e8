"""Operators on feed lines ``(line_id, arrived_at, source, value)``.

The feed is delivered at least once: a redelivery is an exact copy of an
earlier row with the same ``line_id``.  Revisions of an article arrive as new
lines with the same ``id``; arrival order is ``(arrived_at, line_id)``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkstream.functions import json_fields as J
from inkstream.functions.keywords import contains_all
from inkstream.operators.keywords import matched_rules
from inkstream.operators.latest import latest_by_key
from inkstream.operators.running import with_neighbours

ARRIVAL_ORDER = ("arrived_at", "line_id")


def dedupe_deliveries(df: DataFrame, key: str = "line_id") -> DataFrame:
    """One row per delivery; redelivered copies are exact, so any copy will do.

    Deduplicating shuffles the rows, so jobs do it as late as possible, on the
    thinnest projection: aggregates that copies cannot change (latest per id,
    distinct counts of ``line_id``) need no deduplication at all.
    """
    return df.dropDuplicates([key])


def with_document(df: DataFrame, value: str = "value", name: str = "_doc") -> DataFrame:
    """Parse ``value`` once into the variant column ``name``.

    The parse sits in a one-element ``explode`` so that the optimizer cannot
    copy it into later filters: every line is parsed exactly once.
    """
    return df.select("*", F.explode(F.array(J.parse_json(F.col(value)))).alias(name))


def classify_articles(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``reason`` (NULL when valid) and the decoded ``id``, ``title``, ``text``."""
    doc = F.col("_doc")
    parsed = with_document(df, value)
    out = parsed.select(
        *df.columns,
        J.article_reason(F.col(value), doc).alias("reason"),
        J.article_string(F.col(value), doc, "id").alias("id"),
        J.article_string(F.col(value), doc, "title").alias("title"),
        J.article_string(F.col(value), doc, "text").alias("text"),
    )
    return out


def parse_articles(
    df: DataFrame, value: str = "value", on_error: str = "quarantine", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Valid articles as ``(*keep, id, title, text)``.

    With ``on_error="quarantine"`` invalid lines are dropped here (read them
    with :func:`quarantine_lines`); with ``on_error="fail"`` the first invalid
    line fails the job.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    c = classify_articles(df, value)
    if on_error == "fail":
        guard = F.when(
            F.col("reason").isNotNull(),
            F.raise_error(F.concat(F.lit("invalid article line: "), F.col("reason"))),
        )
        # The check sits in an output column so the optimizer keeps it.
        return c.select(*keep, F.coalesce(guard, F.col("id")).alias("id"), "title", "text")
    return c.filter(F.col("reason").isNull()).select(*keep, "id", "title", "text")


def quarantine_lines(classified: DataFrame, keep: tuple[str, ...] = ("line_id", "source", "value")) -> DataFrame:
    """Lines that break the article rule with their raw value and ``reason``."""
    return classified.filter(F.col("reason").isNotNull()).select(*keep, "reason")


def articles_or_lines(classified: DataFrame, keywords: Iterable[str] = (), value: str = "value") -> DataFrame:
    """Rows of :func:`classify_articles` in the shape to store: articles without the raw line, invalid lines without fields.

    Of the articles, only those that match every keyword stay.
    """
    valid = F.col("reason").isNull()
    fields = [F.when(valid, F.col(c)).alias(c) for c in J.ARTICLE_FIELDS]
    rest = [c for c in classified.columns if c not in (*J.ARTICLE_FIELDS, value)]
    kept = classified.filter(~valid | contains_all(F.col("text"), keywords))
    return kept.select(*rest, F.when(~valid, F.col(value)).alias(value), *fields)


def quarantine_report(lines: DataFrame) -> DataFrame:
    """Count distinct invalid deliveries per reason."""
    c = classify_articles(lines.select("line_id", "value"))
    return c.filter(F.col("reason").isNotNull()).groupBy("reason").agg(F.count_distinct("line_id").alias("lines"))


def matching_articles(lines: DataFrame, keywords, keep=("line_id", "arrived_at")) -> DataFrame:
    """Valid article lines whose text contains every keyword."""
    arts = parse_articles(lines, keep=tuple(keep))
    return arts.filter(contains_all(F.col("text"), keywords))


def extract_title(
    df: DataFrame,
    value: str = "value",
    keep: tuple[str, ...] = ("line_id",),
    field: str = "title",
    on_error: str = "quarantine",
) -> DataFrame:
    """Each line's ``field`` (default ``title``) as text whatever its JSON type, plus ``reason``.

    A JSON string is returned as is, a number or boolean as its JSON text, JSON
    null as ``null`` and an object or array as compact JSON.  Rows with a
    non-NULL ``reason`` have no readable value and belong in quarantine; with
    ``on_error="fail"`` the first such line fails the job instead.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    doc = F.col("_doc")
    parsed = with_document(df, value)
    reason = J.title_reason(F.col(value), doc, field)
    text = J.field_text(F.col(value), doc, field)
    if on_error == "fail":
        guard = F.when(reason.isNotNull(), F.raise_error(F.concat(F.lit("unreadable line: "), reason)))
        return parsed.select(*keep, F.lit(None).cast("string").alias("reason"), F.coalesce(guard, text).alias(field))
    return parsed.select(*keep, reason.alias("reason"), text.alias(field))


def _typed(doc, path: str, accepted: tuple[str, ...], target: str):
    value = F.try_variant_get(doc, path, "variant")
    t = F.schema_of_variant(value)
    ok = F.lit(False)
    for prefix in accepted:
        ok = ok | F.startswith(t, F.lit(prefix))
    return F.when(ok, F.try_variant_get(doc, path, target))


def _local_time(text):
    """``yyyy-MM-ddTHH:mm:ss`` text as a timestamp without zone; anything else NULL.

    The text is cast straight to ``timestamp_ntz``, so no session time zone
    (and no daylight-saving gap) is involved.
    """
    ok = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$")
    return F.when(ok, text.try_cast("timestamp_ntz"))


_INTEGRAL = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_NUMBER = _INTEGRAL + ("DECIMAL", "DOUBLE", "FLOAT")


def parse_full_articles(lines: DataFrame) -> DataFrame:
    """Valid article lines under the full raw schema, flattened to typed columns.

    Fields are read by exact name; an absent field, JSON null or a value of an
    unfitting JSON type gives NULL.
    """
    parsed = with_document(lines)
    valid = parsed.filter(J.article_reason(F.col("value"), F.col("_doc")).isNull())
    doc = J.recovered_document(F.col("value"), F.col("_doc"))
    discover = _typed(doc, "$.discoverDate", ("STRING",), "string")
    elements = F.try_variant_get(doc, "$.elements", "variant")
    return valid.select(
        "line_id",
        J.field_string(doc, "id").alias("id"),
        _local_time(_typed(doc, "$.publishDate", ("STRING",), "string")).alias("publishDate"),
        F.try_to_timestamp(discover, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSZ")).alias("discoverDate"),
        J.field_string(doc, "title").alias("title"),
        _typed(doc, "$.language", ("STRING",), "string").alias("language"),
        _typed(doc, "$.url", ("STRING",), "string").alias("url"),
        _typed(doc, "$.website.hostName", ("STRING",), "string").alias("host"),
        _typed(doc, "$.metadata.finSentiment.sentiment", _NUMBER, "double").alias("sentiment"),
        _typed(doc, "$.metadata.readTime.seconds", _INTEGRAL, "bigint").alias("read_seconds"),
        _typed(doc, "$.metadata.category.category", ("STRING",), "string").alias("category"),
        _typed(doc, "$.score", _NUMBER, "double").alias("score"),
        F.when(
            F.startswith(F.schema_of_variant(elements), F.lit("ARRAY")),
            F.array_size(F.try_variant_get(elements, "$", "array<variant>")),
        ).alias("images"),
    )


def revision_history(lines: DataFrame) -> DataFrame:
    """Per article id: valid deliveries, arrival span, distinct titles and last line."""
    # With copies gone first, one distinct count is left, and rows aren't multiplied.
    arts = dedupe_deliveries(parse_articles(lines, keep=("line_id", "arrived_at")).drop("text"))
    return arts.groupBy("id").agg(
        F.count("*").alias("revisions"),
        F.min("arrived_at").alias("first_arrived"),
        F.max("arrived_at").alias("last_arrived"),
        F.count_distinct("title").alias("titles"),
        F.max_by("line_id", F.struct("arrived_at", "line_id")).alias("last_line_id"),
    )


def approx_distinct_ids(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct valid article ids per UTC arrival day.

    Redelivered copies carry the same id, so they never change the sketch and
    need no shuffle of their own.
    """
    arts = parse_articles(lines, keep=("arrived_at",))
    # Whole days since the epoch: a UTC calendar day whatever the session zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("arrived_at")) / 86400).cast("int"))
    return arts.groupBy(day.alias("day")).agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("ids")
    )


def micro_batch_report(lines: DataFrame, interval_seconds: int = 3) -> DataFrame:
    """Per arrival window of ``interval_seconds``: distinct lines and valid articles."""
    c = classify_articles(lines.select("line_id", "arrived_at", "value"))
    secs = F.unix_seconds(F.col("arrived_at"))
    start = F.timestamp_seconds(secs - F.pmod(secs, F.lit(interval_seconds)))
    marked = c.select(start.alias("batch_start"), "line_id", F.col("reason").isNull().alias("article")).distinct()
    return marked.groupBy("batch_start").agg(
        F.count("*").alias("lines"),
        F.count(F.when(F.col("article"), True)).alias("articles"),
    )


def quarantine_by_source(lines: DataFrame) -> DataFrame:
    """Invalid deliveries per landing file and reason: which feeds send broken lines."""
    c = classify_articles(lines.select("line_id", "source", "value"))
    bad = c.filter(F.col("reason").isNotNull())
    return bad.groupBy("source", "reason").agg(F.count_distinct("line_id").alias("lines"))


def arrival_lag_report(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """How long after discovery articles arrive, per UTC arrival day.

    Per day: valid articles with a readable ``discoverDate``, the greatest lag
    in seconds, and approximate median and 99th-percentile lags (the
    percentile sketch merges partially, so a hot day does not load one task).
    """
    doc = F.col("_doc")
    parsed = with_document(lines.select("line_id", "arrived_at", "value"))
    discover = F.try_to_timestamp(
        _typed(doc, "$.discoverDate", ("STRING",), "string"), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSZ")
    )
    valid = parsed.filter(J.article_reason(F.col("value"), doc).isNull()).select(
        "line_id", "arrived_at", discover.alias("discovered")
    )
    lag = (F.unix_micros(F.col("arrived_at")) - F.unix_micros(F.col("discovered"))) / 1e6
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("arrived_at")) / 86400).cast("int"))
    timed = valid.filter(F.col("discovered").isNotNull()).dropDuplicates(["line_id"])
    return timed.groupBy(day.alias("day")).agg(
        F.count("*").alias("articles"),
        F.max(lag).alias("max_lag_seconds"),
        F.percentile_approx(lag, 0.5, accuracy).alias("median_lag_seconds"),
        F.percentile_approx(lag, 0.99, accuracy).alias("p99_lag_seconds"),
    )


def discovered_articles(lines: DataFrame, *more: Column) -> DataFrame:
    """Valid deliveries with the instant they were discovered: line_id, arrived_at, id, discovered and ``more``.

    ``more`` are column expressions on ``_doc``, the parsed line, and ``text``.  ``discovered`` is NULL where
    ``discoverDate`` is absent or doesn't fit.
    """
    parsed = with_document(lines.select("line_id", "arrived_at", "value"))
    valid = parsed.filter(J.article_reason(F.col("value"), F.col("_doc")).isNull())
    doc = J.recovered_document(F.col("value"), F.col("_doc"))
    fields = valid.select("line_id", "arrived_at", J.field_string(doc, "id").alias("id"), J.field_string(doc, "text").alias("text"), doc.alias("_doc"))
    date = _typed(F.col("_doc"), "$.discoverDate", ("STRING",), "string")
    discovered = F.try_to_timestamp(date, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSZ"))
    return dedupe_deliveries(fields.select("line_id", "arrived_at", "id", discovered.alias("discovered"), *more))


def out_of_order_revisions(lines: DataFrame) -> DataFrame:
    """Revisions that arrive after a revision of the same article that was discovered later.

    Columns: line_id, id, arrived_at, discovered and ``newest_before``, the latest discovery among the
    article's earlier revisions.  Revisions without a readable discovery time take no part.
    """
    timed = discovered_articles(lines).filter("discovered is not null")
    seen = with_neighbours(timed, ["id"], ARRIVAL_ORDER, before={"newest_before": F.col("discovered")})
    return seen.filter("newest_before > discovered").select("line_id", "id", "arrived_at", "discovered", "newest_before")


def rule_daily_trends(lines: DataFrame, rules: Sequence[tuple[int, Sequence[str]]]) -> DataFrame:
    """Per keyword rule and UTC day of discovery: articles, sites that carry them and their mean sentiment.

    An article counts once per rule and day, by its last matching revision found that day, so a late line
    replaces what an earlier one said.  Articles without a readable discovery time form the day NULL.
    """
    doc = F.col("_doc")
    matches = discovered_articles(
        lines,
        matched_rules(F.col("text"), rules).alias("rules"),
        _typed(doc, "$.website.hostName", ("STRING",), "string").alias("host"),
        _typed(doc, "$.metadata.finSentiment.sentiment", _NUMBER, "double").alias("sentiment"),
    )
    day = F.date_from_unix_date(F.floor(F.unix_seconds("discovered") / 86400).cast("int"))
    last = latest_by_key(
        matches.select(F.explode("rules").alias("rule_id"), day.alias("day"), "id", *ARRIVAL_ORDER, "host", "sentiment"),
        ["rule_id", "day", "id"], ARRIVAL_ORDER, ["host", "sentiment"],
    )
    return last.groupBy("rule_id", "day").agg(
        F.count("*").alias("articles"), F.count_distinct("host").alias("sites"), F.avg("sentiment").alias("sentiment")
    )
