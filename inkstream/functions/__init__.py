"""Column expressions.  Every function returns a built-in Spark ``Column``."""

from inkstream.functions.codecs import (
    bytes_to_long,
    key_hex,
    long_to_bytes,
    utf8_bytes,
    utf8_text,
)
from inkstream.functions.json_fields import (
    ARTICLE_REASONS,
    TITLE_REASONS,
    article_reason,
    field_string,
    field_type,
    json_text,
    parse_json,
    title_reason,
)
from inkstream.functions.keywords import contains_all, contains_all_of_array

__all__ = [
    "ARTICLE_REASONS",
    "TITLE_REASONS",
    "article_reason",
    "bytes_to_long",
    "contains_all",
    "contains_all_of_array",
    "field_string",
    "field_type",
    "json_text",
    "key_hex",
    "long_to_bytes",
    "parse_json",
    "title_reason",
    "utf8_bytes",
    "utf8_text",
]
