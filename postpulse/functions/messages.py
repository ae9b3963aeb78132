"""Column expressions that read status messages off the topic.

A status message is a UTF-8 JSON object with at least three top-level
fields, named exactly ``Id`` (number or string), ``Text`` (string) and
``CreatedAt`` (integer epoch milliseconds).  Anything else on the status
topic is rejected with a reason instead of failing the batch.

Everything here is a built-in Spark expression, so the checks run inside
whole-stage code generation on the executors and work the same in batch
and in Structured Streaming.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# Topic names used by the producer.
STATUS_TOPIC = "posts_status"
DELETE_TOPIC = "posts_deletes"

# Rejection reasons, in the order they are tested.
NO_VALUE = "no_value"
NOT_JSON = "not_json"
BAD_FIELDS = "bad_fields"

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000

_JSON_SPACE = "[ \\t\\r\\n]*"
# Stands behind every message while it is parsed; no message can contain it.
_END = uuid.uuid4().hex


def utf8_text(value: Column) -> Column:
    """Bytes as UTF-8 text; each invalid byte becomes U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def json_value(text: Column) -> Column:
    """The text parsed as JSON (VARIANT), for the functions below; null if malformed.

    Spark's parser stops after the first value and ignores what follows.  So the text is
    parsed as the first element of a list that ends with a mark of our own: the mark is
    the second element only if the text is exactly one value.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))


def json_field(parsed: Column, name: str, kind: str) -> Column:
    """A field of the parsed object (a dotted path), or null if it is absent or of another type."""
    return F.try_variant_get(parsed, f"$[0].{name}", kind)


def is_json_object(text: Column, parsed: Column) -> Column:
    """True when the text is exactly one well-formed JSON object."""
    return F.coalesce(
        (F.try_variant_get(parsed, "$[1]", "string") == _END) & text.rlike("^" + _JSON_SPACE + "\\{"), F.lit(False)
    )


def json_field_type(parsed: Column, name: str) -> Column:
    """Type name of a top-level field, e.g. BIGINT, STRING, VOID (JSON null).

    Null when the field is absent.  Field names are matched exactly.
    """
    return F.schema_of_variant(json_field(parsed, name, "variant"))


def rejection_reason(value: Column, text: Column, parsed: Column) -> Column:
    """Why ingest rejects a status message, or null when it is accepted."""
    id_type = json_field_type(parsed, "Id")
    text_type = json_field_type(parsed, "Text")
    created_type = json_field_type(parsed, "CreatedAt")
    id_ok = id_type.isin("BIGINT", "STRING", "DOUBLE") | id_type.startswith("DECIMAL")
    return (
        F.when(value.isNull(), F.lit(NO_VALUE))
        .when(~is_json_object(text, parsed), F.lit(NOT_JSON))
        .when(
            ~F.coalesce(id_ok & (text_type == "STRING") & (created_type == "BIGINT"), F.lit(False)),
            F.lit(BAD_FIELDS),
        )
    )


def epoch_ms_to_date(ms: Column) -> Column:
    """UTC calendar day of epoch milliseconds as ``yyyy-MM-dd``.

    Pure integer arithmetic, so the result does not depend on the session
    time zone; negative instants fall on the days before 1970-01-01.  An
    instant beyond the calendar's range gives null instead of failing the
    batch.
    """
    return F.date_from_unix_date(epoch_ms_to_day(ms)).cast("string")


def epoch_ms_to_day(ms: Column) -> Column:
    """Day number (days since 1970-01-01, UTC) of epoch milliseconds; null when out of range."""
    return F.floor(ms / F.lit(MS_PER_DAY)).try_cast("int")


def parse_status(df, value_col: str = "value"):
    """Add ``value_text``, ``reason``, ``id``, ``text``, ``created_at``, ``author``, ``reply_to``, ``date``.

    ``reason`` is null for accepted messages; the field columns are only
    meaningful for accepted ones.  The JSON is parsed once per message: the
    results leave a one-row generator, which keeps the optimizer from
    pushing a later filter on ``reason`` below the parse and repeating it.
    """
    value = F.col(value_col)
    text = F.col("value_text")
    parsed = F.col("_parsed")
    fields = F.struct(
        rejection_reason(value, text, parsed).alias("reason"),
        json_field(parsed, "Id", "string").alias("id"),
        json_field(parsed, "Text", "string").alias("text"),
        json_field(parsed, "CreatedAt", "bigint").alias("created_at"),
        json_field(parsed, "User.Id", "string").alias("author"),
        json_field(parsed, "InReplyToStatusId", "string").alias("reply_to"),
    )
    added = ("value_text", "reason", "id", "text", "created_at", "author", "reply_to", "date")
    rest = [c for c in df.columns if c not in added]
    return (
        df.withColumn("value_text", utf8_text(value))
        .withColumn("_parsed", json_value(text))
        .select(*rest, "value_text", F.inline(F.array(fields)))
        .withColumn("date", epoch_ms_to_date(F.col("created_at")))
    )


def seq_number(partition: Column, offset: Column) -> Column:
    """Total order of messages as ``partition * 2^40 + offset``."""
    return partition.cast("bigint") * F.lit(1 << 40) + offset
