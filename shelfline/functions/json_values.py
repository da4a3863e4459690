"""Typing of JSON values held as Spark variants.

Feed replies are JSON documents whose fields do not always carry the type the
API documents (a product id may arrive as a number or as a digit string). The
helpers here look at the variant's own type, so a JSON integer, a JSON string
and a JSON number with a fraction stay distinguishable.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# A string of ASCII digits, the only text accepted as an identifier.
DIGITS_PATTERN = r"\A[0-9]+\z"

# Largest decimal precision a 64-bit integer can need; wider scale-0 decimals
# come from integers written without fraction that do not fit in a BIGINT.
BIGINT_DIGITS = 18


def json_type(value: Column) -> Column:
    """JSON type name of a variant value.

    One of ``null``, ``boolean``, ``integer`` (a number written without
    fraction or exponent), ``number``, ``string``, ``array`` or ``object``.
    """
    kind = F.schema_of_variant(value)
    decimal_scale = F.regexp_extract(kind, r"^DECIMAL\((\d+),(\d+)\)$", 2)
    decimal_precision = F.regexp_extract(kind, r"^DECIMAL\((\d+),(\d+)\)$", 1)
    return (
        F.when(kind == "VOID", F.lit("null"))
        .when(kind == "BOOLEAN", F.lit("boolean"))
        .when(kind == "BIGINT", F.lit("integer"))
        .when(
            (decimal_scale == "0") & (decimal_precision.cast("int") > BIGINT_DIGITS),
            F.lit("integer"),
        )
        .when(kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"), F.lit("number"))
        .when(kind == "STRING", F.lit("string"))
        .when(kind.startswith("ARRAY"), F.lit("array"))
        .when(kind.startswith("OBJECT"), F.lit("object"))
    )


def identifier(value: Column) -> Column:
    """BIGINT from a JSON integer or a string of ASCII digits; NULL otherwise."""
    kind = F.schema_of_variant(value)
    text = F.try_variant_get(value, "$", "string")
    return (
        F.when(kind == "BIGINT", F.try_variant_get(value, "$", "bigint"))
        .when((kind == "STRING") & text.rlike(DIGITS_PATTERN), text.try_cast("bigint"))
    )


def typed(value: Column, sql_type: str) -> Column:
    """A variant value as ``sql_type`` when its JSON type is that type; NULL otherwise.

    ``bigint`` and ``int`` take JSON integers that fit, ``string`` takes JSON
    strings; nothing is converted from another JSON type.
    """
    kind = F.schema_of_variant(value)
    if sql_type in ("bigint", "int"):
        return F.when(kind == "BIGINT", F.try_variant_get(value, "$", sql_type))
    if sql_type == "string":
        return F.when(kind == "STRING", F.try_variant_get(value, "$", "string"))
    raise ValueError(f"no JSON typing for {sql_type}")


def member(obj: Column, key: str) -> Column:
    """The value of ``key`` in a JSON object, as a variant; NULL if absent or not an object."""
    return F.try_variant_get(obj, f"$['{key}']", "variant")


def json_array_size(text: Column) -> Column:
    """Number of elements of a JSON array document; NULL for any other text.

    The whole text is read once, strictly: no single quotes, no raw control
    characters inside strings. As a reader stops at the end of the first value,
    the text is put into an object in front of its own hash, which is only found
    there if the text is exactly one value.
    """
    mark = F.xxhash64(text)
    wrapped = F.concat(F.lit('{"v":['), text, F.lit('],"mark":'), mark.cast("string"), F.lit("}"))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    read = F.from_json(wrapped, "v array<array<string>>, mark bigint", strict)
    return F.when((read["mark"] == mark) & (F.size(read["v"]) == 1) & read["v"][0].isNotNull(), F.size(read["v"][0]))


def json_array(text: Column) -> Column:
    """The elements of a valid JSON array document, as variants."""
    return F.from_json(text, "array<variant>")


def keep_last_of_repeated_keys(spark: SparkSession) -> None:
    """Read objects with a repeated key as most JSON readers do, instead of refusing them."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
