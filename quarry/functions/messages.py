"""Encoding rows as message values and decoding message values back into rows.

Two formats travel on the topics:

- JSON objects of flower measurements. Numbers are written as the shortest decimal that reads
  back as the same 32-bit float, NaN as the bare token ``NaN``, and null fields are left out.
  When decoding, a message is usable only when its bytes are UTF-8 holding one JSON object and
  nothing else, whose four measurements are JSON numbers; a number given as text does not count.
  ``class`` is taken only from a JSON string.
- Delimited tickets: a double quote, a comma, the nine fields joined by commas, a comma and a
  double quote, e.g. ``",0,F,T,NY,PAS,21,NY,A,14,"``. Fields are plain UTF-8 text without
  escapes, so a field holding a comma or a double quote cannot be encoded.

Everything is a native column expression; invalid input gives null fields and a reason, never
an exception, so a stream keeps running on bad messages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MEASUREMENTS = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
SPECIES = "class"
READING_SCHEMA = "sepal_length float, sepal_width float, petal_length float, petal_width float, `class` string"

# Reasons a message is set aside, in the order they are checked.
NOT_UTF8 = "not_utf8"
NOT_JSON = "not_json"
MISSING_FIELD = "missing_field"
NOT_FRAMED = "not_framed"
WRONG_FIELD_COUNT = "wrong_field_count"
HOLDS_DELIMITER = "holds_delimiter"

_NUMBER_TYPES = r"^(DECIMAL|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT)"


def utf8_text(value: Column) -> Column:
    """The bytes as a string when they are valid UTF-8, else null."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def match_flag(predicted: Column, truth: Column) -> Column:
    """100 when the prediction equals the truth exactly, else 0 (a null on either side gives 0)."""
    return F.when(predicted == truth, 100).otherwise(0).cast("int")


# ---------------------------------------------------------------- JSON measurements


def reading_json(columns: Sequence[str] = (*MEASUREMENTS, SPECIES)) -> Column:
    """A JSON object of the named columns, in order; NaN written as the bare token ``NaN``."""
    numeric = "|".join(c for c in columns if c in MEASUREMENTS)
    text = F.to_json(F.struct(*[F.col(c) for c in columns]))
    return F.regexp_replace(text, f'"({numeric})":"(NaN|-?Infinity)"', "\"$1\":$2")


def whole_json(text: Column) -> Column:
    """The text as a JSON value, or null when it isn't exactly one.

    The parser stops behind the first value. A text that is one value gives a list of one element
    in brackets and also an object's field; trailing text breaks at least one of the two.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    second = F.try_variant_get(listed, "$[1]", "variant")
    return F.when(listed.isNotNull() & second.isNull(), F.try_variant_get(named, "$.v", "variant"))


def parse_reading(value: Column) -> Column:
    """Decode a JSON measurement message: a struct of the four floats, ``class``, ``valid`` and ``reason``.

    Fields of an invalid message are all null.
    """
    text = utf8_text(value)
    doc = whole_json(text)
    is_object = F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))
    numbers = [
        F.coalesce(F.schema_of_variant(F.try_variant_get(doc, f"$.{m}", "variant")).rlike(_NUMBER_TYPES), F.lit(False))
        for m in MEASUREMENTS
    ]
    all_numbers = numbers[0] & numbers[1] & numbers[2] & numbers[3]
    reason = (
        F.when(text.isNull(), F.lit(NOT_UTF8))
        .when(~is_object, F.lit(NOT_JSON))
        .when(~all_numbers, F.lit(MISSING_FIELD))
    )
    valid = reason.isNull()
    fields = [F.when(valid, F.try_variant_get(doc, f"$.{m}", "float")).alias(m) for m in MEASUREMENTS]
    is_text = F.schema_of_variant(F.try_variant_get(doc, "$.class", "variant")) == "STRING"
    species = F.when(valid & is_text, F.try_variant_get(doc, "$.class", "string")).alias(SPECIES)
    return F.struct(*fields, species, valid.alias("valid"), reason.alias("reason"))


def reading_from_json(text: Column) -> Column:
    """The five reading fields parsed from JSON with the declared schema (NaN accepted)."""
    return F.from_json(text, READING_SCHEMA)


# ---------------------------------------------------------------- delimited tickets


def delimited_message(fields: Sequence[str]) -> Column:
    """``"`` ``,`` fields joined by commas ``,`` ``"``; fields must be non-null (fill them first)."""
    return F.concat(F.lit('",'), F.concat_ws(",", *[F.col(f) for f in fields]), F.lit(',"'))


def delimiter_problem(fields: Sequence[str]) -> Column:
    """Null when every field can be written unescaped, else the reason it cannot."""
    bad = F.lit(False)
    for f in fields:
        bad = bad | F.col(f).contains(",") | F.col(f).contains('"')
    return F.when(bad, F.lit(HOLDS_DELIMITER))


def parse_delimited(value: Column, names: Sequence[str]) -> Column:
    """Decode a delimited message into a struct of the named fields, ``valid`` and ``reason``.

    Valid when the bytes are UTF-8 text that starts and ends with a double quote and whose inside
    splits at commas into ``len(names) + 2`` pieces, the first and last empty.
    """
    text = utf8_text(value)
    framed = (F.length(text) >= 2) & text.startswith('"') & text.endswith('"')
    inside = F.substring(text, 2, F.length(text) - 2)
    pieces = F.split(inside, ",", -1)
    open_ends = (F.get(pieces, 0) == "") & (F.get(pieces, F.size(pieces) - 1) == "")
    reason = (
        F.when(text.isNull(), F.lit(NOT_UTF8))
        .when(~framed, F.lit(NOT_FRAMED))
        .when(F.size(pieces) != len(names) + 2, F.lit(WRONG_FIELD_COUNT))
        .when(~open_ends, F.lit(NOT_FRAMED))
    )
    valid = reason.isNull()
    fields = [F.when(valid, F.get(pieces, i + 1)).alias(n) for i, n in enumerate(names)]
    return F.struct(*fields, valid.alias("valid"), reason.alias("reason"))
