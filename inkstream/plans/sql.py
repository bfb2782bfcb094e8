"""SQL (DuckDB dialect) stating what some of the named queries return.

The tables are registered as views under their own names.  Only results that
plain SQL can state are here; strict JSON validation and UTF-8 repair are
tested against Python implementations instead.
"""

# Feed lines without redelivered copies (copies are exact).
DEDUPLICATED_LINES = """
SELECT DISTINCT line_id, arrived_at, source, value FROM wire_lines
"""

# Typed articles whose text holds both 'big' and 'data'.
BIG_DATA_ARTICLES = """
SELECT id, title, text FROM news_articles
WHERE text IS NOT NULL AND contains(text, 'big') AND contains(text, 'data')
"""

# (rule, id) pairs where some row of that id holds every keyword of the rule.
RULE_MATCHES = """
SELECT DISTINCT r.rule_id, a.id
FROM news_articles a, keyword_rules r
WHERE a.text IS NOT NULL AND a.id IS NOT NULL AND a.id <> ''
  AND len(list_filter(r.keywords, lambda k: NOT contains(a.text, k))) = 0
"""

# Per rule: matching rows and distinct non-empty ids.
RULE_MATCH_COUNTS = """
WITH m AS (
  SELECT r.rule_id, a.id
  FROM news_articles a, keyword_rules r
  WHERE a.text IS NOT NULL
    AND len(list_filter(r.keywords, lambda k: NOT contains(a.text, k))) = 0)
SELECT r.rule_id, r.name,
       count(m.rule_id) AS matched_rows,
       count(DISTINCT CASE WHEN m.id <> '' THEN m.id END) AS matched_ids
FROM keyword_rules r LEFT JOIN m ON m.rule_id = r.rule_id
GROUP BY r.rule_id, r.name
"""

# Preview rendering of every article.
DISPLAY_LINES = """
SELECT 'Article{title=''' || coalesce(title, 'null') || '''}' AS line FROM news_articles
"""

# Two cells per writable article.
ARTICLE_CELLS = """
WITH ok AS (
  SELECT * FROM news_articles
  WHERE id IS NOT NULL AND id <> '' AND title IS NOT NULL AND text IS NOT NULL)
SELECT id AS row_key, 'main' AS family, 'Title' AS qualifier, title AS value FROM ok
UNION ALL
SELECT id AS row_key, 'main' AS family, 'Text' AS qualifier, text AS value FROM ok
"""

# The latest version of every cell.
VISIBLE_CELLS = """
SELECT row_key, family, qualifier, value, version FROM store_cells
QUALIFY row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) = 1
"""

# Per topic partition: counts, offset range and gaps, nulls and time range.
PARTITION_SUMMARY = """
SELECT topic, "partition", count(*) AS messages, min("offset") AS min_offset,
       max("offset") AS max_offset, max("offset") - min("offset") + 1 - count(*) AS gaps,
       count(*) FILTER (WHERE "key" IS NULL) AS null_keys,
       count(*) FILTER (WHERE "value" IS NULL) AS null_values,
       min("timestamp") AS first_at, max("timestamp") AS last_at
FROM topic_messages GROUP BY topic, "partition"
"""

# The first 10 distinct lines of every landing file in arrival order.
FILE_HEADS = """
WITH d AS (SELECT DISTINCT line_id, arrived_at, source FROM wire_lines)
SELECT source, CAST(row_number() OVER (PARTITION BY source ORDER BY arrived_at, line_id) AS INTEGER) AS n,
       line_id
FROM d QUALIFY n <= 10
"""

# Every distinct delivery with its landing file.
DISTINCT_LINE_SOURCES = """
SELECT DISTINCT line_id, source FROM wire_lines
"""

# Every delivered line, copies included.
DELIVERED_LINES = """
SELECT line_id, source, value FROM wire_lines
"""

# Every news message once per fresh run.
TWO_REPLAYS = """
SELECT r.run, m."partition", m."offset"
FROM topic_messages m, (VALUES ('first'), ('replay')) r(run)
WHERE m.topic = 'news'
"""

# Landing files in arrival order, one per batch, with their distinct lines.
FILES_IN_ARRIVAL_ORDER = """
SELECT row_number() OVER (ORDER BY min(arrived_at), source) - 1 AS batch_id,
       source, count(DISTINCT line_id) AS lines
FROM wire_lines GROUP BY source
"""
