"""Checks and decoding of landed API responses, as built-in JSON/VARIANT expressions.

A response is checked in this order; the first failing check gives its reason:

1. ``no_data``: HTTP status missing or outside 200-299, body missing, not valid
   JSON, or not a JSON object with at least one key;
2. ``missing_key:<key>``: the first required key that is absent (presence
   only: a key holding ``null`` is present);
3. ``bad_type``: a required value is not an array, or an element has the wrong
   type (axis elements must be integers, capacity labels text, measures
   numbers or null, and every series an object with a text ``name`` and a
   numeric ``data`` array);
4. ``bad_label`` (capacity only): a time label is not a plain decimal integer or, where
   periods are staged, does not name a period of the requested time step.

Steps 1-2 are the presence checks of ``validate``; ``gate`` adds 3-4. The body
is parsed once into a VARIANT; ``schema_of_variant`` states the exact JSON type
of each value, so a string inside a number array is caught even where a typed
JSON read would silently cast or null it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.functions.time import parse_year, period_start
from wattgrid.schemas import CAPACITY, PAYLOAD_SCHEMAS, POWER, PRICE, REQUIRED_KEYS

# JSON type summaries (schema_of_variant) accepted for each kind of array.
NUMBER_ARRAY = r"^ARRAY<(BIGINT|DOUBLE|DECIMAL\(\d+,\d+\)|VOID)>$"
INTEGER_ARRAY = r"^ARRAY<(BIGINT|VOID)>$"
TEXT_ARRAY = r"^ARRAY<(STRING|VOID)>$"


def _no_nulls(arr: Column) -> Column:
    return ~F.exists(arr, lambda x: x.isNull())


def parsed(body: Column) -> Column:
    """The body as VARIANT; NULL unless the whole of it is one valid JSON value.

    The parser ignores text after the first value. The body is therefore parsed as the first entry of an
    array, followed by a text that no body can know: it comes second only if the body is one value.
    A repeated key is valid JSON and keeps its last value.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    end = uuid4().hex
    both = F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{end}"]')))
    whole = F.try_variant_get(both, "$[1]", "string") == end
    return F.when(whole, F.variant_get(both, "$[0]", "variant"))


def presence_reason(dataset: str, v: Column | None = None) -> Column:
    """``no_data``, ``missing_key:<key>`` or NULL, from ``status`` and ``v``, the parsed ``body``."""
    v = parsed(F.col("body")) if v is None else v
    present = [F.variant_get(v, f"$.{key}", "variant").isNotNull() for key in REQUIRED_KEYS[dataset]]
    # Any required key shows that there is an object with keys; only without one is the body's type looked up.
    has_keys = reduce(or_, present) | F.coalesce(F.schema_of_variant(v).rlike("^OBJECT<.+>"), F.lit(False))
    status = F.col("status")
    no_data = status.isNull() | (status < 200) | (status > 299) | v.isNull() | ~has_keys
    reason = F.when(no_data, F.lit("no_data"))
    for key, there in zip(REQUIRED_KEYS[dataset], present):
        reason = reason.when(~there, F.lit(f"missing_key:{key}"))
    return reason


def _series_ok(v: Column) -> Column:
    series = F.try_variant_get(v, "$.production_types", "array<variant>")

    def one(e: Column) -> Column:
        name_t = F.schema_of_variant(F.variant_get(e, "$.name", "variant"))
        data_t = F.schema_of_variant(F.variant_get(e, "$.data", "variant"))
        return F.coalesce((name_t == "STRING") & data_t.rlike(NUMBER_ARRAY), F.lit(False))

    return F.coalesce(series.isNotNull() & F.forall(series, one), F.lit(False))


def type_ok(dataset: str, v: Column) -> Column:
    """Whether the required values of parsed payload ``v`` have the declared JSON types."""

    def kind(path: str) -> Column:
        return F.coalesce(F.schema_of_variant(F.variant_get(v, path, "variant")), F.lit(""))

    if dataset == PRICE:
        axis = F.try_variant_get(v, "$.unix_seconds", "array<bigint>")
        return (
            kind("$.unix_seconds").rlike(INTEGER_ARRAY)
            & F.coalesce(_no_nulls(axis), F.lit(False))
            & kind("$.price").rlike(NUMBER_ARRAY)
        )
    if dataset == POWER:
        axis = F.try_variant_get(v, "$.unix_seconds", "array<bigint>")
        return (
            kind("$.unix_seconds").rlike(INTEGER_ARRAY)
            & F.coalesce(_no_nulls(axis), F.lit(False))
            & _series_ok(v)
        )
    labels = F.try_variant_get(v, "$.time", "array<string>")
    return kind("$.time").rlike(TEXT_ARRAY) & F.coalesce(_no_nulls(labels), F.lit(False)) & _series_ok(v)


def labels_ok(v: Column) -> Column:
    """Whether every capacity time label is a plain decimal integer that fits BIGINT."""
    labels = F.try_variant_get(v, "$.time", "array<string>")
    return F.coalesce(F.forall(labels, lambda x: parse_year(x).isNotNull()), F.lit(False))


def periods_ok(v: Column) -> Column:
    """Whether every capacity time label names a real period of the request's ``time_step``."""
    labels = F.try_variant_get(v, "$.time", "array<string>")
    return F.coalesce(F.forall(labels, lambda x: period_start(x, "time_step").isNotNull()), F.lit(False))


def with_variant(responses: DataFrame) -> DataFrame:
    """Adds ``_v``, the body parsed once as VARIANT (NULL when not valid JSON)."""
    return responses.withColumn("_v", parsed(F.col("body")))


def check(
    responses: DataFrame, dataset: str, labels: Callable[[Column], Column] | None = labels_ok
) -> DataFrame:
    """Adds ``reason`` (NULL when accepted) and ``_v`` (the parsed body).

    ``labels`` is the rule for the time labels of capacity: integers by default,
    ``periods_ok`` for periods of any time step, None for no rule.
    """
    df = with_variant(responses)
    v = F.col("_v")
    reason = presence_reason(dataset, v)
    reason = reason.when(~type_ok(dataset, v), F.lit("bad_type"))
    if dataset == CAPACITY and labels:
        reason = reason.when(~labels(v), F.lit("bad_label"))
    return df.withColumn("reason", reason)


def decode(df: DataFrame, dataset: str) -> DataFrame:
    """Adds the typed payload fields from ``_v`` (call after ``check`` accepted them)."""
    v = F.col("_v")
    out = df
    for f in PAYLOAD_SCHEMAS[dataset].fields:
        out = out.withColumn(f.name, F.try_variant_get(v, f"$.{f.name}", f.dataType.simpleString()))
    return out


def _series_fit(v: Column) -> Column:
    """Whether every series element is NULL or an object whose name is text and data numeric."""
    series = F.try_variant_get(v, "$.production_types", "array<variant>")

    def one(e: Column) -> Column:
        kind = F.schema_of_variant(e)
        name_t = F.schema_of_variant(F.variant_get(e, "$.name", "variant"))
        data_t = F.schema_of_variant(F.variant_get(e, "$.data", "variant"))
        is_obj = kind.startswith("OBJECT<")
        name_ok = F.coalesce(name_t.isin("STRING", "VOID"), F.lit(True))
        data_ok = F.coalesce(data_t.rlike(NUMBER_ARRAY) | (data_t == "VOID"), F.lit(True))
        return e.isNull() | (kind == "VOID") | (is_obj & name_ok & data_ok)

    return F.coalesce(F.forall(series, one), F.lit(False))


def decode_json(responses: DataFrame, dataset: str) -> DataFrame:
    """Typed nested records straight from the JSON text, with the declared schema.

    A field is NULL when the body is missing, not JSON or not an object, when
    the key is absent or null, or when any element inside it does not fit the
    declared type, however deep: a typed JSON read alone would null only the
    innermost misfit, so the series list is also checked on the parsed VARIANT.
    Integers read as doubles where doubles are declared.
    """
    schema = PAYLOAD_SCHEMAS[dataset]
    responses = with_variant(responses)
    record = F.when(F.col("_v").isNotNull(), F.from_json(F.col("body"), schema))
    cols = []
    for f in schema.fields:
        c = record[f.name]
        if f.name == "production_types":
            c = F.when(_series_fit(F.col("_v")), c)
        cols.append(c.alias(f.name))
    return responses.select("request_id", *cols)
