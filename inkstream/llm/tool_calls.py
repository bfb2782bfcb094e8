"""Link the tool calls of conversations to their results, check them and write them as canonical JSON.

Calls and results are joined by their identifier.  A call may name an earlier
call whose result it builds on; its level is the number of calls that must come before it one
after the other, so sorting by level puts calls in an order in which each has all
it needs.  Levels are found by following twice as many references in every round,
so a chain of a million calls takes twenty rounds, and no conversation is gathered
in one place.

Everything is built from Spark's own column functions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from inkstream.session import checkpoint_root

#: JSON types by the names that tool schemas use for them.
TYPE_PATTERNS = {
    "string": "^STRING$", "integer": "^BIGINT$", "number": "^(BIGINT|DOUBLE|DECIMAL.*)$", "boolean": "^BOOLEAN$",
    "array": "^ARRAY.*", "object": "^OBJECT.*", "null": "^VOID$",
}
_CALL = ["conv_id", "call_id"]


def levels(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``level`` of each distinct call (conv_id, call_id, after).

    The level is 0 for calls that build on none, and null for those whose
    references lead round in a circle.  A reference to no call of the conversation counts as none.
    """
    checkpoint_root(calls.sparkSession)
    known = calls.select("conv_id", F.col("call_id").alias("after"), F.lit(True).alias("known"))
    state = calls.join(known, ["conv_id", "after"], "left").select(
        *_CALL, F.when(F.col("known"), F.col("after")).alias("up"), F.when(F.col("known"), 1).otherwise(0).cast("long").alias("level")
    ).checkpoint()
    waiting = state.where("up is not null").count()
    while waiting:
        above = state.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("level").alias("more"))
        state = state.join(above, ["conv_id", "up"], "left").select(
            *_CALL, F.col("next").alias("up"), (F.col("level") + F.coalesce("more", F.lit(0))).alias("level")
        ).checkpoint()
        # Each round settles some calls, unless only circles are left.
        left = state.where("up is not null").count()
        if left == waiting:
            break
        waiting = left
    return state.select(*_CALL, F.when(F.col("up").isNull(), F.col("level")).alias("level"))


def argument_errors(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a call's arguments, in sorted order: a map of variants against a tool's parameters."""
    names = F.map_keys(arguments)

    def wrong(name: Column) -> Column:
        kind = F.element_at(parameters, name)["type"]
        pattern = F.element_at(F.create_map(*(F.lit(x) for pair in TYPE_PATTERNS.items() for x in pair)), kind)
        return ~F.coalesce(F.regexp_like(F.schema_of_variant(F.element_at(arguments, name)), pattern), F.lit(False))

    needed = F.map_keys(F.map_filter(parameters, lambda _, p: p["required"]))
    listed = F.array_intersect(names, F.map_keys(parameters))
    return F.array_sort(
        F.concat(
            F.transform(F.array_except(names, F.map_keys(parameters)), lambda n: F.concat(F.lit("unknown "), n)),
            F.transform(F.array_except(needed, names), lambda n: F.concat(F.lit("missing "), n)),
            F.transform(F.filter(listed, wrong), lambda n: F.concat(F.lit("type of "), n)),
        )
    )


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call, and per result without a call, with the call's level, errors and JSON.

    ``calls``: ``conv_id``, ``call_id``, ``name``, ``arguments`` (JSON text) and ``after`` (a call's id or null).
    ``results``: ``conv_id``, ``call_id`` and ``content``.
    ``tools``: ``name`` and ``parameters``, a map from names to (``type``, ``required``).

    Returns ``conv_id``, ``call_id``, ``level``, ``errors`` and ``json``.  The JSON has sorted
    keys and no white space, and holds the call and its result; a result that is JSON
    itself is embedded, any other is a string.  ``errors`` is empty for a sound call; it names
    arguments that the tool's schema doesn't allow, an unknown tool, unreadable
    arguments, a missing result, a missing call and circular references.

    Of calls or results that repeat an id, the one that sorts first counts, and
    ``errors`` says so unless they are equal.  Rows with a null id are left out.  Other columns are ignored.
    """

    def first(rows: DataFrame, *columns: str) -> DataFrame:
        whole = F.struct(*(F.col(c).cast("string").alias(c) for c in columns))
        found = rows.where("conv_id is not null and call_id is not null").groupBy(*_CALL).agg(
            F.min(whole).alias("row"), (F.min(F.xxhash64(whole)) != F.max(F.xxhash64(whole))).alias("repeated")
        )
        return found.select(*_CALL, "row.*", "repeated")

    checkpoint_root(calls.sparkSession)
    called = first(calls, "name", "arguments", "after").checkpoint()
    answered = first(results, "content").withColumnRenamed("repeated", "repeated_result").withColumn("answered", F.lit(True))
    rows = (
        called.withColumn("called", F.lit(True)).join(levels(called.select(*_CALL, "after")), _CALL)
        .join(answered, _CALL, "full").join(tools.select("name", "parameters").dropDuplicates(["name"]), "name", "left")
    )
    value = F.try_parse_json("arguments")
    is_object = F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))
    arguments = F.when(is_object, F.from_json("arguments", "map<string,variant>"))
    checks = {
        "no call": F.col("called").isNull(),
        "no result": F.col("answered").isNull(),
        "repeated call": F.col("repeated"),
        "repeated result": F.col("repeated_result"),
        "circular": F.col("called") & F.col("level").isNull(),
        "unknown tool": F.col("called") & F.col("parameters").isNull(),
        "unreadable arguments": F.col("called") & ~is_object,
    }
    errors = F.concat(
        F.array_compact(F.array(*(F.when(test, F.lit(name)) for name, test in checks.items()))),
        F.coalesce(argument_errors(arguments, F.col("parameters")), F.array().cast("array<string>")),
    )
    content = F.coalesce(F.try_parse_json("content"), F.col("content").cast("variant"))
    json = F.to_json(
        F.struct(value.alias("arguments"), F.col("call_id").alias("id"), F.col("name").alias("name"), content.alias("result"))
    )
    return rows.select(*_CALL, "level", errors.alias("errors"), json.alias("json"))
