"""Decoding and encoding of feed JSON as Spark column expressions.

Two parsers serve two needs:

* Messages are decoded with ``from_json`` and the fixed seven-field schema,
  permissively: a number in a text field keeps its JSON text, a delay is kept
  only when it is a JSON integer within 32 bits (``"5"``, ``5.0`` and
  ``3000000000`` give null) and anything that is not a JSON object gives all
  fields null.
* Board snapshots and search answers are parsed to VARIANT, which tells an
  absent key from a JSON null and an object from other values -- needed for
  the element validity rules.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from perrong.schemas import OBSERVATION, OBSERVATION_FIELDS


#: Marks the end of a text that is parsed inside an array.
END = "end of text"


def message_text(value: Column) -> Column:
    """The message bytes as UTF-8 text."""
    return value.cast("string")


def is_json_object(text: Column) -> Column:
    """True when ``text`` is valid JSON whose top level is an object."""
    return F.coalesce(variant_is_object(parse_variant(text)), F.lit(False))


def object_keys(text: Column) -> Column:
    """Top-level keys of a JSON object; null for any other text."""
    return F.when(is_json_object(text), F.json_object_keys(text))


def decode_observation(text: Column) -> Column:
    """Struct of the seven observation fields decoded from message text."""
    return F.from_json(F.when(is_json_object(text), text), OBSERVATION, {"mode": "PERMISSIVE"})


def encode_observation(*more: str) -> Column:
    """UTF-8 JSON bytes of the seven fields of the current row, and of ``more`` columns after them.

    Null fields are written as JSON null and text is written as is (no
    escaping of non-ASCII letters), so decoding gives the row back exactly.
    """
    record = F.struct(*[F.col(c) for c in [*OBSERVATION_FIELDS, *more]])
    return F.to_json(record, {"ignoreNullFields": "false"}).cast("binary")


def parse_variant(text: Column) -> Column:
    """VARIANT of JSON text, or null when the text is not valid UTF-8 JSON.

    Spark's JSON readers stop after the first value and ignore what follows.
    The text is therefore parsed as the first of two array items: anything
    after the value breaks the array or adds to it.

    Objects that repeat a key are valid JSON; the last value counts.  Spark
    rejects them unless the session says otherwise, so this sets
    ``spark.sql.variant.allowDuplicateKeys`` for the session.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    framed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END}"]')))
    items = F.try_variant_get(framed, "$", "array<variant>")

    def first_of_two(parts: Column) -> Column:
        alone = (F.size(parts) == 2) & (F.try_variant_get(parts[1], "$", "string") == END)
        return F.when(alone, parts[0])

    # Within transform the parsed items have a name, so the text is parsed once.
    return F.when(F.is_valid_utf8(text), F.transform(F.array(items), first_of_two)[0])


def variant_is_object(v: Column) -> Column:
    """True when the variant holds a JSON object."""
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def variant_array(v: Column, path: str) -> Column:
    """ARRAY<VARIANT> at ``path``; null when absent, null or not an array."""
    return F.try_variant_get(v, path, "array<variant>")


def variant_text(v: Column, path: str) -> Column:
    """Text at ``path``: a string as is, a number as its text, null when absent."""
    return F.try_variant_get(v, path, "string")


def variant_string(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else null."""
    item = F.try_variant_get(v, path, "variant")
    return F.when(F.schema_of_variant(item) == "STRING", F.try_variant_get(item, "$", "string"))


def variant_int32(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON integer within 32 bits, else null."""
    item = F.try_variant_get(v, path, "variant")
    return F.when(
        F.schema_of_variant(item) == F.lit("BIGINT"), F.try_variant_get(item, "$", "int")
    )


def variant_json(v: Column) -> Column:
    """JSON text of a variant; null for a JSON null."""
    return F.when(~F.is_variant_null(v), F.to_json(v))
