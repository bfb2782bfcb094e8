"""Strict reading of JSON text with Spark's variant type.

Feed lines are untrusted.  A line only counts as an article when it is one
JSON object (leading and trailing white space and anything after the first
complete value are ignored) with no repeated top-level key and whose ``id``,
``title`` and ``text`` keys, in exact case, hold JSON strings.  ``from_json``
and ``get_json_object`` cannot enforce that: they turn numbers into strings
and do not tell a JSON ``null`` from a missing key.  The variant type keeps the
JSON type of every value, rejects repeated keys and decodes ``\\u`` escapes, so
all checks below are plain built-in expressions.  It reads values nested up to
about 1,000 levels deep; a line beyond that counts as ``not_json``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reasons a line fails the article rule, in the order they are tested.
ARTICLE_REASONS = (
    "not_json",
    "not_object",
    "duplicate_key",
    "missing_field",
    "wrong_type",
    "empty_id",
)

# Reasons a line has no readable title, in the order they are tested.
TITLE_REASONS = ("not_json", "not_object", "duplicate_key", "missing_title")

ARTICLE_FIELDS = ("id", "title", "text")


def parse_json(raw: Column) -> Column:
    """Parse JSON text to a variant; NULL when the text is not one JSON value."""
    return F.try_parse_json(raw)


def field(doc: Column, name: str) -> Column:
    """The value of top-level key ``name`` (exact case) as a variant, NULL if absent."""
    return F.try_variant_get(doc, f"$.{name}", "variant")


def field_type(doc: Column, name: str) -> Column:
    """JSON type of a top-level field: ``STRING``, ``BIGINT``, ``VOID`` (null), ``OBJECT<...>``..."""
    return F.schema_of_variant(field(doc, name))


def field_string(doc: Column, name: str) -> Column:
    """The decoded string of a field that holds a JSON string (else unspecified)."""
    return F.try_variant_get(doc, f"$.{name}", "string")


def json_text(value: Column) -> Column:
    """A variant rendered as text: a JSON string as is, anything else as compact JSON."""
    return F.when(
        F.schema_of_variant(value) == F.lit("STRING"),
        F.try_variant_get(value, "$", "string"),
    ).otherwise(F.to_json(value))


def _is_object(doc: Column) -> Column:
    return F.startswith(F.schema_of_variant(doc), F.lit("OBJECT"))


_FALLBACK_SCHEMA = "struct<id: variant, title: variant, text: variant>"
#: Readers other than the variant parser also take single quotes and numbers like NaN, unless told not to.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _is_strict_json(raw: Column) -> Column:
    """True for text that starts with one complete JSON object under the standard's own rules."""
    read = F.from_json(raw, "struct<_broken: string, id: variant>", {**STRICT, "columnNameOfCorruptRecord": "_broken"})
    return F.json_object_keys(raw).isNotNull() & read.getField("_broken").isNull()


def _is_strict_array(raw: Column) -> Column:
    """True for text that starts with one complete JSON array."""
    return F.json_array_length(raw).isNotNull() & F.from_json(raw, "array<string>", STRICT).isNotNull()


def is_strict(raw: Column) -> Column:
    """True for text that starts with one complete JSON object or array under the standard's own rules."""
    return _is_strict_array(raw) | _is_strict_json(raw)


def _fallback(raw: Column, name: str) -> Column:
    """A top-level field read on its own, for objects the variant parser rejected.

    The variant parser rejects a whole document when any object in it repeats
    a key; reading just the three article fields still works when the repeat
    is elsewhere.  Used only for lines whose full parse failed.
    """
    return F.from_json(raw, _FALLBACK_SCHEMA).getField(name)


def article_field(raw: Column, doc: Column, name: str) -> Column:
    """Field ``name`` as a variant, from the parsed document or, failing that, read on its own."""
    return F.when(doc.isNotNull(), field(doc, name)).otherwise(_fallback(raw, name))


def article_string(raw: Column, doc: Column, name: str) -> Column:
    """The decoded string of an article field that holds a JSON string."""
    return F.when(doc.isNotNull(), field_string(doc, name)).otherwise(
        F.try_variant_get(_fallback(raw, name), "$", "string")
    )


def article_reason(raw: Column, doc: Column) -> Column:
    """First reason the line breaks the article rule, NULL for a valid article.

    ``doc`` must be ``parse_json(raw)``; it is passed in so that callers can
    parse once and reuse the variant for the field values.  A document the
    variant parser rejects is checked through its top-level keys: an array whose elements repeat
    a key is ``not_object``, a repeated top-level key is ``duplicate_key``, no object at all is ``not_json``, and
    an object whose only repeats are nested is judged on its three fields.
    """
    types = [field_type(doc, name) for name in ARTICLE_FIELDS]
    all_strings = (types[0] == "STRING") & (types[1] == "STRING") & (types[2] == "STRING")
    any_missing = types[0].isNull() | types[1].isNull() | types[2].isNull()
    return (
        F.when(doc.isNull(), _unparsed_reason(raw))
        .when(
            all_strings,
            F.when(field_string(doc, "id") == F.lit(""), F.lit("empty_id")),
        )
        .when(~_is_object(doc), F.lit("not_object"))
        .when(any_missing, F.lit("missing_field"))
        .otherwise(F.lit("wrong_type"))
    )


def _unparsed_reason(raw: Column) -> Column:
    keys = F.json_object_keys(raw)
    present = [F.array_contains(keys, F.lit(n)) for n in ARTICLE_FIELDS]
    fields = [F.schema_of_variant(_fallback(raw, n)) for n in ARTICLE_FIELDS]
    strings = (fields[0] == "STRING") & (fields[1] == "STRING") & (fields[2] == "STRING")
    empty_id = F.try_variant_get(_fallback(raw, "id"), "$", "string") == F.lit("")
    return (
        F.when(_is_strict_array(raw), F.lit("not_object"))
        .when(~_is_strict_json(raw), F.lit("not_json"))
        .when(F.size(F.array_distinct(keys)) < F.size(keys), F.lit("duplicate_key"))
        .when(~(present[0] & present[1] & present[2]), F.lit("missing_field"))
        .when(~F.coalesce(strings, F.lit(False)), F.lit("wrong_type"))
        .when(empty_id, F.lit("empty_id"))
    )


def title_reason(raw: Column, doc: Column, name: str = "title") -> Column:
    """First reason the line has no readable field ``name``, NULL when it has one.

    The reason for an absent field is ``missing_<name>``.
    """
    keys = F.json_object_keys(raw)
    unparsed = (
        F.when(_is_strict_array(raw), F.lit("not_object"))
        .when(~_is_strict_json(raw), F.lit("not_json"))
        .when(F.size(F.array_distinct(keys)) < F.size(keys), F.lit("duplicate_key"))
        .when(~F.array_contains(keys, F.lit(name)), F.lit(f"missing_{name}"))
    )
    return (
        F.when(doc.isNull(), unparsed)
        .when(field(doc, name).isNotNull(), F.lit(None).cast("string"))
        .when(~_is_object(doc), F.lit("not_object"))
        .otherwise(F.lit(f"missing_{name}"))
    )


def field_text(raw: Column, doc: Column, name: str = "title") -> Column:
    """A top-level field rendered as text (see :func:`json_text`), read on its own if the parse failed."""
    alone = F.from_json(raw, f"struct<`{name}`: variant>").getField(name)
    return F.when(doc.isNotNull(), json_text(field(doc, name))).otherwise(json_text(alone))


FULL_FIELDS = (
    "id", "publishDate", "discoverDate", "title", "language", "text", "structuredText", "url",
    "elements", "website", "metadata", "score",
)


def recovered_document(raw: Column, doc: Column) -> Column:
    """``doc``, or for an object the parser rejected, its raw-article fields read on their own.

    In the recovered document an absent field reads as JSON null; callers that
    need presence use the top-level keys.
    """
    schema = "struct<" + ", ".join(f"`{n}`: variant" for n in FULL_FIELDS) + ">"
    return F.coalesce(doc, F.to_variant_object(F.from_json(raw, schema)))
