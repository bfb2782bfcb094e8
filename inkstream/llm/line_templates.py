"""Remove lines that recur across documents, found as templates of a fixed-depth tree.

A line's way down the tree is its number of tokens and then its leading tokens.
Tokens with digits are variable fields from the start.  In a leaf that lines of
enough documents reach, a token that a small share of them has at its place is a
field as well.  Tokens that aren't fields make the line's template, and a template
that enough documents share is boilerplate: its lines are dropped everywhere.

How small a share makes a field depends on how many templates meet in the leaf, so
every line is generalised at a few shares, and one recurring template suffices.
Shares, unlike counts, give a line the same template in a small table and in a large one.

A document of which every line recurs is a copy of others rather than a text with
boilerplate around it.  It is left whole, for document-level deduplication to judge.
Copies may have changed lines.  Such a line stands beside one that other documents
follow with a recurring line, whereas a header is followed by new text in each.

Lines are counted by key, with sums formed before each shuffle, so a line that a
third of all documents share costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from inkstream.session import checkpoint_root

MIN_DOCUMENTS = 10
MIN_TOKENS = 3
LEADING_TOKENS = 2
FIXED_SHARE = 0.75
#: A token is fixed if it has this share of the documents of its leaf, from the finest template to the most general.
TOKEN_SHARES = (0.0, 0.1, 0.4)
COPY_SHARE = 0.5

_KEY = ["doc_id", "version"]


def _tokens(line: Column, limit: int = -1) -> Column:
    """White-space separated tokens, those with a digit as ``*``."""
    return F.split(F.trim(F.regexp_replace(line, r"(?<!\S)[^\s0-9]*[0-9]\S*", "*")), r"\s+", limit)


def _lines(documents: DataFrame) -> DataFrame:
    return documents.select(*_KEY, F.posexplode(F.split("text", "\n")).alias("line_no", "line"))


def _shared(rows: DataFrame, by: list[str], min_documents: int) -> DataFrame:
    """The keys that rows of at least ``min_documents`` documents have, and the number of those documents.

    They are checkpointed, so that a join with them sees its sides' sizes and can split a frequent key.
    """
    return (
        rows.select(*by, *_KEY).distinct().groupBy(*by).agg(F.count("*").alias("n_documents"))
        .where(F.col("n_documents") >= min_documents).checkpoint()
    )


def recurring_lines(
    documents: DataFrame, min_documents: int, min_tokens: int, leading_tokens: int, fixed_share: float,
    token_shares: tuple[float, ...] = TOKEN_SHARES,
) -> DataFrame:
    """``doc_id``, ``version``, ``line_no`` and ``n_tokens`` of every line that isn't blank, and its template if that recurs."""
    tokens = _tokens(F.col("line"))
    lines = (
        _lines(documents)
        .where(F.trim("line") != "")
        .select(*_KEY, "line_no", tokens.alias("tokens"))
        .select(
            *_KEY, "line_no", F.size("tokens").alias("n_tokens"),
            F.xxhash64(F.size("tokens"), F.slice("tokens", 1, leading_tokens)).alias("leaf"),
            F.xxhash64("tokens").alias("template"),
        )
        .checkpoint()
    )
    plain = _shared(lines, ["leaf", "template"], min_documents).select("leaf", "template", F.lit(True).alias("plain"))
    busy = _shared(lines.where(F.col("n_tokens") >= min_tokens), ["leaf"], min_documents)
    judged = lines.join(plain, ["leaf", "template"], "left").checkpoint()

    # Only lines of busy leaves that don't recur as they are need their words looked at.
    open_lines = (
        judged.where(F.col("plain").isNull() & (F.col("n_tokens") >= min_tokens)).join(busy, "leaf", "left_semi")
        .select(*_KEY, "line_no", "leaf", "n_tokens")
    )
    by_document = open_lines.groupBy(*_KEY).agg(F.collect_list(F.struct("line_no", "leaf", "n_tokens")).alias("open"))
    words = (
        documents.join(by_document, _KEY)
        .select(*_KEY, F.split("text", "\n").alias("lines"), F.explode("open").alias("open"))
        .select(*_KEY, "open.*", F.posexplode(_tokens(F.get("lines", F.col("open.line_no")))).alias("place", "token"))
        .checkpoint()
    )
    in_leaf = _shared(words.where("place = 0"), ["leaf"], min_documents).withColumnRenamed("n_documents", "n_leaf")
    fixed = (
        _shared(words, ["leaf", "place", "token"], min_documents).join(in_leaf, "leaf")
        .select("leaf", "place", "token", (F.col("n_documents") / F.col("n_leaf")).alias("share"))
    )
    levels = []
    for level, share in enumerate(token_shares):
        is_fixed = F.col("share") >= share
        levels.append(F.struct(
            F.lit(level).alias("level"),
            F.count(F.when(is_fixed, 1)).alias("n_fixed"),
            F.bit_xor(F.when(is_fixed, F.xxhash64(F.lit(level), "place", "token"))).alias("general"),
        ))
    general = (
        words.join(fixed, ["leaf", "place", "token"])
        .groupBy(*_KEY, "line_no", "leaf", "n_tokens").agg(F.array(*levels).alias("levels"))
        .select(*_KEY, "line_no", "leaf", "n_tokens", F.inline("levels"))
        .where(F.col("n_fixed") >= fixed_share * F.col("n_tokens"))
        .checkpoint()
    )
    general = general.join(_shared(general, ["leaf", "general"], min_documents), ["leaf", "general"], "left_semi")
    general = general.groupBy(*_KEY, "line_no").agg(F.max_by("general", "level").alias("general"))
    recurring = F.coalesce("general", F.when(F.col("plain"), F.col("template")))
    return judged.join(general, [*_KEY, "line_no"], "left").select(*_KEY, "line_no", "n_tokens", recurring.alias("recurring"))


def copied_documents(lines: DataFrame, copy_share: float = COPY_SHARE) -> DataFrame:
    """``doc_id`` and ``version`` of documents whose every line recurs or is a changed line of a copy.

    More than ``copy_share`` of a copy's tokens are in recurring lines.
    Lines between two recurring ones are changed if one of these two has, in half of
    its places or more, a recurring line on that side.
    """
    place = Window.partitionBy(*_KEY).orderBy("line_no")
    before, after = place.rangeBetween(Window.unboundedPreceding, -1), place.rangeBetween(1, Window.unboundedFollowing)
    is_recurring = F.col("recurring").isNotNull().cast("int")
    beside = lines.select(
        *_KEY, "recurring",
        F.last("recurring", ignorenulls=True).over(before).alias("previous"), F.coalesce(F.last(is_recurring).over(before), F.lit(0)).alias("after_one"),
        F.first("recurring", ignorenulls=True).over(after).alias("next"), F.coalesce(F.first(is_recurring).over(after), F.lit(0)).alias("before_one"),
    ).where("recurring is not null or previous is not null or next is not null").checkpoint()
    usual = (
        beside.where("recurring is not null").groupBy("recurring")
        .agg((F.avg("before_one") >= 0.5).alias("leads"), (F.avg("after_one") >= 0.5).alias("follows")).checkpoint()
    )
    # Missing neighbours get a key of their document's own, as nulls would all meet in one task.
    none = F.xxhash64(*_KEY)
    gaps = beside.where("recurring is null").select(
        *_KEY, F.coalesce("previous", none).alias("previous"), F.coalesce("next", none).alias("next")
    ).distinct()
    own = (
        gaps.join(usual.select(F.col("recurring").alias("previous"), "leads"), "previous", "left")
        .join(usual.select(F.col("recurring").alias("next"), "follows"), "next", "left")
        .where(~F.coalesce("leads", F.lit(False)) & ~F.coalesce("follows", F.lit(False)))
    )
    mostly = (
        lines.groupBy(*_KEY).agg(F.sum("n_tokens").alias("n"), F.sum(F.when(F.col("recurring").isNotNull(), F.col("n_tokens"))).alias("n_recurring"))
        .where(F.col("n_recurring") > copy_share * F.col("n")).select(*_KEY)
    )
    return mostly.join(own, _KEY, "left_anti")


def drop_recurring_lines(
    documents: DataFrame,
    *,
    min_documents: int = MIN_DOCUMENTS,
    min_tokens: int = MIN_TOKENS,
    leading_tokens: int = LEADING_TOKENS,
    fixed_share: float = FIXED_SHARE,
    token_shares: tuple[float, ...] = TOKEN_SHARES,
) -> DataFrame:
    """``documents`` with recurring lines taken out of ``text``, and the columns ``n_lines`` and ``n_dropped``.

    A template recurs if lines of ``min_documents`` documents have it and at least
    ``fixed_share`` of its tokens aren't fields.  Lines of fewer than
    ``min_tokens`` tokens always stay.  A document stays whole if all its lines recur,
    those short ones included, or are changed lines of a copy (see ``copied_documents``);
    blank lines don't count.

    Every row comes back, with all its columns; columns of ``documents`` that are
    named like the two new ones are replaced.  Null texts stay null and have no
    lines; an empty text has one, empty line.  Equal rows count as one document.
    """
    checkpoint_root(documents.sparkSession)
    kept = [c for c in documents.columns if c not in ("n_lines", "n_dropped")]
    texts = documents.select("doc_id", "text").where("text is not null").withColumn(
        "version", F.xxhash64("text")
    ).withColumn("doc_id", F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    lines = recurring_lines(texts, min_documents, min_tokens, leading_tokens, fixed_share, token_shares).checkpoint()
    # Repeated rows have the same line numbers twice, hence the set.
    drops = (
        lines.where(F.col("recurring").isNotNull() & (F.col("n_tokens") >= min_tokens))
        .groupBy(*_KEY).agg(F.collect_set("line_no").alias("_drop"))
        .join(copied_documents(lines), _KEY, "left_anti")
        .select(F.col("doc_id").alias("_doc"), F.col("version").alias("_version"), "_drop")
    )
    rows = documents.select(*kept).join(
        drops,
        (F.coalesce(F.col("doc_id").cast("string"), F.lit("")) == F.col("_doc")) & (F.xxhash64("text") == F.col("_version")),
        "left",
    )
    split = F.split("text", "\n")
    left = F.filter(split, lambda _, i: ~F.array_contains("_drop", i))
    return rows.withColumns(
        {
            "text": F.when(F.col("_drop").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")),
            "n_lines": F.when(F.col("text").isNull(), 0).otherwise(F.size(split)),
            "n_dropped": F.coalesce(F.size(F.col("_drop")), F.lit(0)),
        }
    ).select(*kept, "n_lines", F.greatest("n_dropped", F.lit(0)).alias("n_dropped"))
