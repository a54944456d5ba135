"""Column expressions that decode an extractor response into a typed document.

Everything here is a built-in Spark expression, so decoding runs inside
whole-stage code generation with no Python on the executors.  The JSON text is
parsed once into a VARIANT and every field is read from it.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Marker appended after the payload to prove that it holds exactly one JSON value:
# "[<text>,\"<marker>\"]" parses to a two-element array only when nothing follows the value.
_END_MARKER = "~tallyframe-end-of-payload~"

_WS = "[ \\t\\r\\n]"
_WS_CHARS = " \t\r\n"
_NUMERIC_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
# Values that count as "nothing extracted": {}, [], null, false, 0 (any spelling) and "".
_EMPTY_TEXT = ("\\A" + _WS + "*(\\{" + _WS + "*\\}|\\[" + _WS + "*\\]|null|false|\"\"|"
               "-?0(\\.0+)?([eE][+-]?[0-9]+)?)" + _WS + "*\\z")

DEC = "decimal(18,4)"


def clean_text(payload: Column) -> Column:
    """Strip surrounding spaces, tabs and line breaks, then delete Markdown fences anywhere."""
    stripped = F.trim(payload, F.lit(_WS_CHARS))
    return F.replace(F.replace(stripped, F.lit("```json"), F.lit("")), F.lit("```"), F.lit(""))


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let an object that names a key twice count as JSON; its last value holds."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def single_value(text: Column) -> Column:
    """Parse ``text`` as one JSON value; the result is a VARIANT array ``[value, marker]``
    or NULL when the text is not exactly one JSON value."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"' + _END_MARKER + '"]')))
    ok = ((F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_END_MARKER))
          & F.try_variant_get(wrapped, "$[2]", "variant").isNull())
    return F.when(ok, wrapped)


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, "$." + name, "variant")


def string_kind_ok(x: Column) -> Column:
    """True when a variant field is absent, JSON null or a string."""
    return x.isNull() | F.is_variant_null(x) | (_kind(x) == F.lit("STRING"))


def number_kind_ok(x: Column) -> Column:
    """True when a variant field is absent, JSON null or a number (booleans and text are not)."""
    return x.isNull() | F.is_variant_null(x) | _kind(x).isin(*_NUMERIC_KINDS) | _kind(x).startswith("DECIMAL")


def decimal_fits(x: Column) -> Column:
    """A present number must fit DECIMAL(18,4) after rounding."""
    return (x.isNull() | F.is_variant_null(x)
            | F.try_variant_get(x, "$", DEC).isNotNull())


def to_decimal(x: Column) -> Column:
    return F.try_variant_get(x, "$", DEC)


def to_string(x: Column) -> Column:
    return F.try_variant_get(x, "$", "string")


def item_fields(items: Column) -> Column:
    """The fields of each element of ``items``, read once; NULL when it is not an array.

    Functions over array elements compute an expression again wherever it occurs, so the checks below
    take the fields from here.
    """
    arr = F.try_variant_get(items, "$", "array<variant>")
    return F.transform(arr, lambda e: F.struct(
        _kind(e).startswith("OBJECT").alias("is_object"), _field(e, "name").alias("name"),
        _field(e, "qty").alias("qty"), _field(e, "price").alias("price")))


def items_ok(items: Column, fields: Column) -> Column:
    """``items`` is absent, null, or an array of objects with well-typed name, qty and price."""
    def good(e: Column) -> Column:
        return (e["is_object"] & string_kind_ok(e["name"])
                & number_kind_ok(e["qty"]) & decimal_fits(e["qty"])
                & number_kind_ok(e["price"]) & decimal_fits(e["price"]))

    return items.isNull() | F.is_variant_null(items) | (fields.isNotNull() & F.forall(fields, good))


def items_value(fields: Column) -> Column:
    return F.transform(fields, lambda e: F.struct(
        to_string(e["name"]).alias("name"), to_decimal(e["qty"]).alias("qty"), to_decimal(e["price"]).alias("price")))


def calendar_date(text: Column) -> Column:
    """A ``YYYY-MM-DD`` text that names a real calendar day, else NULL."""
    return F.when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(text, "yyyy-MM-dd"))


def is_empty_text(text: Column) -> Column:
    return text.rlike(_EMPTY_TEXT)


def first_char(text: Column) -> Column:
    return F.substring(F.ltrim(text, F.lit(_WS_CHARS)), 1, 1)
