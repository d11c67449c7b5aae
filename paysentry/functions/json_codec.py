"""Strict JSON decoding of topic payloads and JSON encoding of results.

A payload is parsed twice by Spark's JSON reader, both times with a fixed
schema and never inferred: once with the declared Spark types, which gives the
values, and once with every field read as VARIANT, which tells whether the
payload is an object at all and which JSON type each field really holds. A
field keeps its value only when that JSON type fits its declared kind:

* ``int``: a JSON integer within signed 64 bits (quoted numbers, fractions and
  larger integers give null);
* ``number``: any JSON number, including the non-standard ``NaN`` token
  (integers become doubles; quoted text such as ``"12.5"`` or ``"NaN"`` gives null);
* ``string``: a JSON string, kept exactly as decoded.

Each field also gets a state column, ``<field>_state``, one of ``ok``,
``missing`` (no such key), ``json_null``, ``wrong_type`` or ``not_object``
(the payload is null, broken, empty, or a JSON value other than an object).
Everything runs inside the JVM; no Python touches a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysentry.schemas import INT, NUMBER, SPARK_TYPE, STRING

_TYPED = "_payload_typed"
_PROBE = "_payload_probe"
_CLOSED = "_payload_closed"
# The end of an object's text.
OBJECT_END = r"\}[ \t\r\n]*\z"

OK = "ok"
MISSING = "missing"
JSON_NULL = "json_null"
WRONG_TYPE = "wrong_type"
NOT_OBJECT = "not_object"


def payload_text(value: Column) -> Column:
    """The message value read as UTF-8 text."""
    return value.cast("string")


def decode_payload(df: DataFrame, fields: Sequence[tuple[str, str]], value_col: str = "value") -> DataFrame:
    """Add ``is_object``, one typed column per field and one ``<field>_state`` column per field."""
    text = payload_text(F.col(value_col))
    typed_ddl = ", ".join(f"`{name}` {SPARK_TYPE[kind]}" for name, kind in fields)
    probe_ddl = ", ".join(f"`{name}`: VARIANT" for name, _ in fields)
    strict = {"allowSingleQuotes": "false"}
    # As the only element of an array, an object with anything behind it is broken text.
    alone = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<struct<{probe_ddl}>>", strict)
    # The two parses and the look at the text's end are produced by a generator (one
    # row out per row in), so filters on decoded fields stay above it: the optimizer
    # cannot inline them into every predicate that reads one of the fields.
    parsed = F.struct(
        F.from_json(text, typed_ddl, strict).alias(_TYPED),
        alone.alias(_PROBE),
        text.rlike(OBJECT_END).alias(_CLOSED),
    )
    staged = df.select("*", F.inline(F.array(parsed)))
    whole = (F.size(_PROBE) == 1) & F.col(_CLOSED)
    staged = staged.withColumn(_PROBE, F.when(whole, F.get(_PROBE, F.lit(0)))).withColumn("is_object", F.col(_PROBE).isNotNull())
    columns = {}
    for name, kind in fields:
        probe = F.col(f"{_PROBE}.`{name}`")
        typed = F.col(f"{_TYPED}.`{name}`")
        present = F.col("is_object") & probe.isNotNull() & ~F.is_variant_null(probe)
        if kind == INT:
            fits = typed.isNotNull()
        elif kind == NUMBER:
            fits = typed.isNotNull() & (F.schema_of_variant(probe) != F.lit("STRING"))
        elif kind == STRING:
            fits = F.schema_of_variant(probe) == F.lit("STRING")
        else:
            raise ValueError(f"unknown field kind {kind!r}")
        ok = present & fits
        columns[name] = F.when(ok, typed)
        columns[f"{name}_state"] = (
            F.when(~F.col("is_object"), F.lit(NOT_OBJECT))
            .when(probe.isNull(), F.lit(MISSING))
            .when(F.is_variant_null(probe), F.lit(JSON_NULL))
            .when(ok, F.lit(OK))
            .otherwise(F.lit(WRONG_TYPE))
        )
    return staged.withColumns(columns).drop(_TYPED, _PROBE, _CLOSED)


def any_wrong_type(fields: Sequence[tuple[str, str]]) -> Column:
    """True when at least one field holds a JSON value of the wrong type."""
    cond = F.lit(False)
    for name, _ in fields:
        cond = cond | (F.col(f"{name}_state") == F.lit(WRONG_TYPE))
    return cond


def encode_json(columns: Sequence[str | Column], numbers: Sequence[str] = ("amount",)) -> Column:
    """A JSON object of the given columns; null fields are left out of the object.

    Spark writes a NaN or infinite double as a quoted string. For the named
    number fields the quotes are removed again, so ``NaN`` travels as the same
    bare token producers send and a strict decoder still reads a number.
    (Inside JSON strings quotes are escaped, so only the field itself can match.)
    """
    text = F.to_json(F.struct(*columns), {"ignoreNullFields": "true"})
    for name in numbers:
        text = F.regexp_replace(text, f'"{name}":"(NaN|-?Infinity)"', f'"{name}":$1')
    return text


__all__ = [
    "INT",
    "NUMBER",
    "STRING",
    "OK",
    "MISSING",
    "JSON_NULL",
    "WRONG_TYPE",
    "NOT_OBJECT",
    "decode_payload",
    "any_wrong_type",
    "encode_json",
    "payload_text",
]
