"""Repair status messages whose fields a misconfigured producer wrapped, renamed or quoted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.messages import STATUS_TOPIC, json_field, json_value

_OBJECT = "map<string,variant>"


def _field(fields: Column, name: str) -> Column:
    """A field by its name or, if absent, the only one whose name differs just in case."""
    alike = F.filter(F.map_keys(fields), lambda key: F.lower(key) == name.lower())
    return F.when(F.map_contains_key(fields, name), F.element_at(fields, name)).when(
        F.size(alike) == 1, F.element_at(fields, F.get(alike, 0)))


def repaired_messages(rejected: DataFrame) -> DataFrame:
    """Rejected JSON objects (``partition, offset, value_text``) as messages with exact field names.

    An object in the field ``payload`` is taken out if there is no ``Id`` beside it, names
    are corrected in case, and a ``CreatedAt`` given as a string of digits becomes a
    number.  The result may still be no valid message; ingest decides.
    """
    parsed = rejected.withColumn("_parsed", json_value(F.col("value_text")))
    whole = F.try_variant_get("_parsed", "$[0]", _OBJECT)
    inner = json_field(F.col("_parsed"), "payload", _OBJECT)
    opened = parsed.withColumn(
        "_fields", F.when(~F.map_contains_key(whole, "Id") & inner.isNotNull(), inner).otherwise(whole))
    named = opened.select("partition", "offset", *[_field(F.col("_fields"), n).alias(n) for n in ("Id", "Text", "CreatedAt")])
    digits = F.when(F.schema_of_variant("CreatedAt") == "STRING", F.try_variant_get("CreatedAt", "$", "string"))
    number = F.when(digits.rlike(r"\A-?[0-9]+\z"), digits.try_cast("bigint"))
    created = F.coalesce(F.try_parse_json(number.cast("string")), F.col("CreatedAt"))
    return named.select(
        F.encode(F.to_json(F.struct("Id", "Text", created.alias("CreatedAt"))), "UTF-8").alias("value"),
        F.lit(STATUS_TOPIC).alias("topic"), "partition", "offset", F.lit(None).cast("timestamp").alias("timestamp"))
