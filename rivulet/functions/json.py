"""JSON payload inspection as JVM-side column expressions.

Payloads are parsed once into a VARIANT; member kinds are read from the variant
so that a JSON string "5" and a JSON number 5 stay distinguishable, which the
record decoders need ("a number as written" versus "text").
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_JSON_SPACE = " \t\r\n"

INTEGER_KINDS = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
FLOAT_KINDS = ["DOUBLE", "FLOAT"]


def parse_object(payload: Column) -> Column:
    """VARIANT of the payload when it is one well-formed JSON object, else NULL.

    Leading and trailing JSON white space is allowed; arrays, scalars, truncated
    text and trailing garbage give NULL.
    """
    trimmed = F.trim(payload, F.lit(_JSON_SPACE))
    looks_like_object = trimmed.startswith("{") & trimmed.endswith("}")
    return F.when(looks_like_object, F.try_parse_json(payload))


def with_parsed_object(df, payload: Column, name: str = "obj"):
    """Add the parsed payload as a VARIANT column, evaluated once per row.

    The parse sits in a generator, so the optimizer cannot inline it into every
    filter and projection that reads a member (it would re-parse the text each time).
    """
    return df.select("*", F.inline(F.array(F.struct(parse_object(payload).alias(name)))))


def with_members(df, obj: str, keys: list[str], prefix: str = "_m_"):
    """Add each member of the variant column ``obj`` as a VARIANT column and its kind as a STRING column.

    Later expressions test the kind columns, so each member's type is worked out once per row.
    """
    df = df.select("*", *[member(F.col(obj), k).alias(f"{prefix}{k}") for k in keys])
    return df.select("*", *[kind(F.col(f"{prefix}{k}")).alias(f"{prefix}{k}_kind") for k in keys])


def kind_is_text(k: Column) -> Column:
    return k == "STRING"


def kind_is_number(k: Column) -> Column:
    return k.isin(*(INTEGER_KINDS + FLOAT_KINDS)) | k.startswith("DECIMAL(")


def kind_is_integer(k: Column) -> Column:
    return k.isin(*INTEGER_KINDS)


def member(obj: Column, key: str) -> Column:
    """The member ``key`` of a variant object as a VARIANT; SQL NULL when absent."""
    escaped = key.replace("\\", "\\\\").replace('"', '\\"')
    return F.variant_get(obj, f'$["{escaped}"]', "variant")


def kind(value: Column) -> Column:
    """Type name of a variant value: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, OBJECT<..>, VOID."""
    return F.schema_of_variant(value)


def is_present(value: Column) -> Column:
    return value.isNotNull()


def is_text(value: Column) -> Column:
    return kind(value) == "STRING"


def is_number(value: Column) -> Column:
    k = kind(value)
    return k.isin(*(INTEGER_KINDS + FLOAT_KINDS)) | k.startswith("DECIMAL(")


def is_integer(value: Column) -> Column:
    """A JSON integer literal that fits a 64-bit long."""
    return kind(value).isin(*INTEGER_KINDS)


def as_text(value: Column) -> Column:
    return F.try_variant_get(value, "$", "string")


def as_long(value: Column) -> Column:
    return F.try_variant_get(value, "$", "bigint")


def as_double(value: Column) -> Column:
    return F.try_variant_get(value, "$", "double")


_TOKEN = r'"[^"]*"|[{}\[\]:]|[^\s{}\[\]:,"]+'


def literal(payload: Column, key: str) -> Column:
    """The last number, true, false or null under ``key`` in the text of a JSON object, with the very characters it is written in.

    Members of nested objects and what merely looks like a member inside a text are passed over.
    """
    # Escaped quotes and backslashes would hide where a text ends; no other escape can.
    tokens = F.regexp_extract_all(F.regexp_replace(payload, r'\\["\\]', "__"), F.lit(_TOKEN), F.lit(0))
    start = F.struct(F.lit(0).alias("depth"), F.lit("").alias("name"), F.lit("").alias("last"), F.lit(None).cast("string").alias("found"))

    def step(state: Column, token: Column) -> Column:
        name = F.when(state["name"].contains("\\"), as_text(F.try_parse_json(state["name"]))).otherwise(F.btrim(state["name"], F.lit('"')))
        here = (state["depth"] == 1) & (state["last"] == ":") & (name == key)
        depth = state["depth"] + F.when(token.isin("{", "["), 1).when(token.isin("}", "]"), -1).otherwise(0)
        return F.struct(depth.alias("depth"), state["last"].alias("name"), token.alias("last"), F.when(here, token).otherwise(state["found"]).alias("found"))

    return F.aggregate(tokens, start, step, lambda state: state["found"])


def text_or_number_as_written(obj: Column, payload: Column, key: str) -> Column:
    """Text of the JSON string under ``key``, or a number with all its digits, sign and exponent; NULL for other kinds."""
    value = member(obj, key)
    return F.when(is_text(value), as_text(value)).when(is_number(value), literal(payload, key))


def number_or_numeric_text(value: Column) -> Column:
    """A JSON number, or a JSON string that holds a decimal number, as a double."""
    text = as_text(value)
    numeric_text = text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
    return (F.when(is_number(value), as_double(value))
            .when(is_text(value) & numeric_text, F.trim(text).try_cast("double")))


def object_entries(value: Column) -> Column:
    """MAP<STRING, VARIANT> of a variant object; NULL when it is not an object."""
    return F.try_variant_get(value, "$", "map<string,variant>")
