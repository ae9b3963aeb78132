"""Shared pieces of the reference SQL used to test the jobs.

Each job module states, next to its code, a DuckDB query over the landed
tables (registered as views under their table names) that returns the same
rows.  These fragments are the common parts: reading the status topic,
scoring, current posts, the sign rule and term extraction.
"""

# Status messages as UTF-8 text; invalid bytes that can never occur in UTF-8
# (C0, C1, F5-FF) become U+FFFD.
STATUS_TEXT_CTE = r"""
status_text AS (
  SELECT "partition", "offset", "timestamp", value,
         CASE WHEN value IS NULL THEN NULL
              ELSE COALESCE(TRY(decode(value)),
                   decode(unhex(replace(regexp_replace(regexp_replace(hex(value), '([0-9A-F]{2})', '\1,', 'g'),
                                                       '(C0|C1|F[5-9A-F]),', 'EFBFBD,', 'g'), ',', ''))))
         END AS value_text
  FROM post_messages
  WHERE topic = 'posts_status'
)"""

# Reason a status message is rejected, or NULL when accepted.
STATUS_CHECKED_CTE = STATUS_TEXT_CTE + r""",
status_checked AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'no_value'
         WHEN NOT json_valid(value_text) OR json_type(value_text) <> 'OBJECT' THEN 'not_json'
         WHEN COALESCE(json_type(value_text, '$.Id'), 'NULL') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
           OR COALESCE(json_type(value_text, '$.Text'), 'NULL') <> 'VARCHAR'
           OR COALESCE(json_type(value_text, '$.CreatedAt'), 'NULL') NOT IN ('UBIGINT', 'BIGINT')
           THEN 'bad_fields'
    END AS reason
  FROM status_text
)"""

# Accepted status messages with id, text, created_at and UTC date.
ACCEPTED_CTE = STATUS_CHECKED_CTE + r""",
accepted AS (
  SELECT "partition", "offset", "timestamp",
         json_extract_string(value_text, '$.Id') AS id,
         json_extract_string(value_text, '$.Text') AS text,
         CAST(json_extract(value_text, '$.CreatedAt') AS BIGINT) AS created_at,
         CAST(DATE '1970-01-01' + CAST(floor(CAST(json_extract(value_text, '$.CreatedAt') AS BIGINT) / 86400000.0) AS INTEGER) AS VARCHAR) AS date
  FROM status_checked
  WHERE reason IS NULL
)"""

# Polarity words: exact lines, positive wins, empty line excluded.
POLARITY_CTE = r"""
polarity AS (
  SELECT line AS word, CASE WHEN bool_or(list = 'positive') THEN 1.0 ELSE -1.0 END AS polarity
  FROM lexicon_lines
  WHERE list IN ('positive', 'negative') AND line <> ''
  GROUP BY line
)"""

# Every accepted message scored: one row per delivery.
SCORED_CTE = ACCEPTED_CTE + "," + POLARITY_CTE + r""",
pieces AS (
  SELECT "partition", "offset", unnest(string_split(text, ' ')) AS piece FROM accepted
),
piece_scores AS (
  SELECT p."partition", p."offset", CAST(SUM(COALESCE(w.polarity, 0.0)) AS DOUBLE) AS score
  FROM pieces p LEFT JOIN polarity w ON w.word = p.piece
  GROUP BY p."partition", p."offset"
),
scored AS (
  SELECT a.*, s.score FROM accepted a JOIN piece_scores s USING ("partition", "offset")
)"""

# Current posts: per id, the delivery with the greatest (partition, offset).
CURRENT_POSTS_CTE = SCORED_CTE + r""",
current_posts AS (
  SELECT id, text, date, score FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY "partition" DESC, "offset" DESC) AS rn FROM scored
  ) WHERE rn = 1
)"""

# Current rows of the keyed store (post_versions).
STORE_CURRENT_CTE = r"""
store_current AS (
  SELECT id, text, date, score FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_id DESC, seq DESC) AS rn FROM post_versions
  ) WHERE rn = 1 AND NOT deleted
)"""

# Stop words: trimmed of Unicode white space, lower-case.
STOP_CTE = r"""
stop_words AS (
  SELECT DISTINCT lower(regexp_replace(line, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) AS stop
  FROM lexicon_lines WHERE list = 'stop'
)"""

# Terms of a text (list), before stop words are removed.
TERMS_EXPR = (
    r"list_filter(list_transform(regexp_extract_all({text}, '[\p{{L}}\p{{N}}_][\p{{L}}\p{{N}}_'']*'), "
    r"lambda t: regexp_replace(t, '''s$', '')), lambda t: NOT regexp_matches(t, '^\p{{Nd}}+$'))"
)

# Unicode white space at either end of a string.
OUTER_SPACE_REGEX = r"'^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$'"

# Finite decimal number with optional sign.
DECIMAL_REGEX = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$'"


def terms_expr(text: str) -> str:
    """DuckDB expression for the terms of the named text column."""
    return TERMS_EXPR.format(text=text)
