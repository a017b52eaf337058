"""Verdicts on raw call messages.

A message is a valid call when its text is exactly one JSON object whose 12 call
keys are all present and non-null, ``call_id`` and ``call_group_id`` are JSON
integers in the signed 32-bit range, the ten other fields are JSON strings or
numbers (a number stands for its text as sent: ``7`` becomes ``"7"`` and ``1.50``
becomes ``"1.50"``), and
all six times parse (see :mod:`switchboard.functions.times`). Extra keys are
ignored. Otherwise the first reason that applies, in this order, rejects it:

``empty_message``     the value is null or only white space
``malformed_record``  not exactly one JSON object (truncated, single-quoted, an
                      array, trailing text, duplicate keys), an id that is not a
                      32-bit JSON integer, or a field that is an object, array or
                      boolean
``missing_field``     one of the 12 keys is absent or null
``bad_timestamp``     one of the six times does not parse

JSON is parsed once per message into a VARIANT, in the JVM. To catch trailing
text, the message is parsed as the first element of a two-element array whose
second element is a fixed marker: any text after the object breaks the array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchboard.functions.times import time_millis

# The 12 keys of a call record, in their declared order.
CALL_FIELDS = (
    "call_id",
    "call_group_id",
    "call_start_time",
    "call_queue_start_time",
    "call_queue_end_time",
    "call_handling_start_time",
    "call_handling_end_time",
    "call_end_time",
    "department",
    "customer_id",
    "product",
    "call_reason",
)
ID_FIELDS = ("call_id", "call_group_id")
TIME_FIELDS = CALL_FIELDS[2:8]
TEXT_FIELDS = tuple(f for f in CALL_FIELDS if f not in ID_FIELDS)

# Reject reasons, in the order they are tested.
REJECT_REASONS = ("empty_message", "malformed_record", "missing_field", "bad_timestamp")

_MARKER = "\u0000end-of-message"
_MARKER_JSON = '"\\u0000end-of-message"'
_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def clear_text(value: Column) -> Column:
    """Message text with double quotes where it has only single ones, and out of an array around it.

    An array of several objects, or of none, is then still no single object.
    """
    quoted = F.when(value.contains('"'), value).otherwise(F.translate(value, "'", '"'))
    return F.regexp_replace(quoted, r"(?s)^[ \t\r\n]*\[(.*)\][ \t\r\n]*\z", "$1")


def with_verdict(df: DataFrame, value: str = "value", fraction: str = "millis", lenient: bool = False) -> DataFrame:
    """Add ``reason`` (null for a valid call) and the 12 decoded call fields.

    With ``lenient``, ids may be texts of digits, and times may have a ``T`` before the
    hour or end with their seconds; their fields then hold the usual form.

    Work is staged in separate projections (parse, then field kinds, then
    times, then the verdict) and each stage's results are referenced as
    columns, so the JSON text is parsed once per message rather than once per
    use. The results come out of a one-row ``inline`` generator: Spark does not
    push a filter on a generator's output beneath it, so a later filter on
    ``reason`` cannot pull the stages back into one expression. Decoded fields
    are meaningful only where ``reason`` is null.
    """
    wrapped = F.concat(F.lit("["), F.col(value), F.lit("," + _MARKER_JSON + "]"))
    staged = df.withColumn("_doc", F.try_parse_json(wrapped))
    # Each cast takes all 12 fields out of the object at once, which is much faster than a search for each field.
    as_sent = ", ".join(f"{f}: variant" for f in CALL_FIELDS)
    as_used = ", ".join(f"{f}: {'bigint' if f in ID_FIELDS else 'string'}" for f in CALL_FIELDS)
    staged = staged.withColumns(
        {
            "_sent": F.try_variant_get("_doc", "$[0]", f"struct<{as_sent}>"),
            "_used": F.try_variant_get("_doc", "$[0]", f"struct<{as_used}>"),
            "_tail_ok": F.variant_get("_doc", "$[2]", "variant").isNull()
            & (F.try_variant_get("_doc", "$[1]", "string") == F.lit(_MARKER)),
        }
    )
    staged = staged.withColumns({f"_k_{f}": F.schema_of_variant(F.col(f"_sent.{f}")) for f in CALL_FIELDS})
    longs = {f"_l_{f}": F.col(f"_used.{f}") for f in ID_FIELDS}
    texts = {f: F.col(f"_used.{f}") for f in TEXT_FIELDS}
    # Parsing changes numbers such as 7.0 and 1e3, so their text comes from the message. No time is a number.
    for f in set(TEXT_FIELDS) - set(TIME_FIELDS):
        number = F.regexp_extract(value, rf'"{f}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
        texts[f] = F.when(F.col(f"_k_{f}") == "STRING", texts[f]).otherwise(F.coalesce(F.nullif(number, F.lit("")), texts[f]))
    staged = staged.withColumns({"_is_obj": F.col("_sent").isNotNull(), **longs, **texts})
    if lenient:
        digits = {f: F.try_variant_get(f"_sent.{f}", "$", "string").rlike(r"^[0-9]+\z") & F.col(f"_l_{f}").isNotNull() for f in ID_FIELDS}
        usual = {f"_k_{f}": F.when(digits[f] & (F.col(f"_k_{f}") == "STRING"), "BIGINT").otherwise(F.col(f"_k_{f}")) for f in ID_FIELDS}
        staged = staged.withColumns(usual | {f: _usual_time(F.col(f)) for f in TIME_FIELDS})
    staged = staged.withColumns({f"_ms_{f}": time_millis(F.col(f), fraction) for f in TIME_FIELDS})

    def kind(f: str) -> Column:
        return F.col(f"_k_{f}")

    one_object = F.coalesce(F.col("_doc").isNotNull() & F.col("_tail_ok") & F.col("_is_obj"), F.lit(False))
    bad_ids = [
        F.coalesce(
            kind(f).isNotNull() & (kind(f) != "VOID")
            & ~((kind(f) == "BIGINT") & F.col(f"_l_{f}").between(_INT_MIN, _INT_MAX)),
            F.lit(False),
        )
        for f in ID_FIELDS
    ]
    bad_text = [
        F.coalesce(kind(f).startswith("OBJECT") | kind(f).startswith("ARRAY") | (kind(f) == "BOOLEAN"), F.lit(False))
        for f in TEXT_FIELDS
    ]
    missing = _any([kind(f).isNull() | (kind(f) == "VOID") for f in CALL_FIELDS])
    bad_time = _any([F.col(f"_ms_{f}").isNull() for f in TIME_FIELDS])
    empty = F.col(value).isNull() | (F.col("_doc").isNull() & F.col(value).rlike(r"^\s*$"))
    reason = (
        F.when(empty, F.lit("empty_message"))
        .when(~one_object | _any(bad_ids) | _any(bad_text), F.lit("malformed_record"))
        .when(missing, F.lit("missing_field"))
        .when(bad_time, F.lit("bad_timestamp"))
    )
    ids = [F.when(F.col(f"_l_{f}").between(_INT_MIN, _INT_MAX), F.col(f"_l_{f}").cast("int")).alias(f) for f in ID_FIELDS]
    outputs = F.struct(reason.alias("reason"), *ids, *[F.col(f) for f in TEXT_FIELDS])
    return staged.select(*df.columns, F.inline(F.array(outputs)))


def _usual_time(text: Column) -> Column:
    spaced = F.regexp_replace(text, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T(?=[0-9]{2}:)", "$1 ")
    return F.regexp_replace(spaced, r"^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})\z", "$1.0")


def _any(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out
