"""Typed access to JSON record values.

Record values are bytes. A value is *decodable* when it is valid UTF-8, and a JSON object
when it parses and its first non-blank character is ``{``. Fields are read through Spark's
variant type, so that a field of the wrong JSON type (a number written as text, an object
where a string is expected) reads as null instead of being coerced.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Type names that schema_of_variant reports for JSON integers.
_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")

_ISO_TIME = r"^\d{4}-\d{2}-\d{2}[Tt]\d{2}:\d{2}(:\d{2}([.,]\d+)?)?([Zz]|[+-]\d{2}(:?\d{2})?)?\z"

# Follows each text that is parsed; new in every process, so no record can hold it.
_END_MARK = secrets.token_hex(16)


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utf8_text(binary_col) -> Column:
    """Bytes as text; null when null or not valid UTF-8."""
    return F.try_validate_utf8(_c(binary_col).cast("string"))


def parse_object(text_col) -> Column:
    """A variant holding the parsed JSON object, or null for anything else.

    The parser stops after the first value it finds. So the text is parsed as the first of two
    items of an array, the second being a mark that no text can know: anything that follows the
    object then breaks the array, adds items or hides the mark.
    Of repeated keys the last one counts, where the session allows them (``allow_repeated_keys``).
    """
    text = _c(text_col)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END_MARK}"]')))

    def first_item(p: Column) -> Column:
        whole = (F.try_variant_get(p, "$[1]", "string") == _END_MARK) & F.try_variant_get(p, "$[2]", "variant").isNull()
        return F.when(whole, F.try_variant_get(p, "$[0]", "variant"))

    # As the item of an array, the parsed pair is named once, so it is parsed once.
    return F.when(text.rlike(r"^[ \t\r\n]*\{"), F.transform(F.array(pair), first_item)[0])


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let this session parse JSON objects that repeat a key, which are valid JSON."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def value_object(binary_col="value") -> Column:
    """Parse a record value (bytes) as a JSON object variant."""
    return parse_object(utf8_text(binary_col))


def once(col) -> Column:
    """``col`` as a column that is computed once per row, for values that cost much, such as parsed text.

    Spark moves a filter below the columns it reads and computes those again there, once for each mention.
    It does not do so with the rows of a generator, which this is; a ``select`` may hold one of them.
    """
    return F.explode(F.array(_c(col)))


def field(v, path: str) -> Column:
    """The raw variant at ``path`` ($-rooted JSON path), or null when absent."""
    return F.try_variant_get(_c(v), path, "variant")


def json_type(v, path: str) -> Column:
    """schema_of_variant of the field: 'STRING', 'BIGINT', 'DECIMAL(4,2)', 'OBJECT<...>', 'VOID'..."""
    return F.schema_of_variant(field(v, path))


def is_string(v, path: str) -> Column:
    return F.coalesce(json_type(v, path) == F.lit("STRING"), F.lit(False))


def is_integer(v, path: str) -> Column:
    t = json_type(v, path)
    return F.coalesce(t.isin(*_INTEGER_TYPES) | t.rlike(r"^DECIMAL\(\d+,0\)$"), F.lit(False))


def is_number(v, path: str) -> Column:
    t = json_type(v, path)
    return F.coalesce(t.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL"),
                      F.lit(False))


def is_object(v, path: str) -> Column:
    return F.coalesce(json_type(v, path).startswith("OBJECT"), F.lit(False))


def is_present(v, path: str) -> Column:
    """The field exists and is not JSON null."""
    t = json_type(v, path)
    return F.coalesce(t != F.lit("VOID"), F.lit(False))


def get_string(v, path: str) -> Column:
    """A JSON string field, null when absent, null or of another type."""
    return F.when(is_string(v, path), F.try_variant_get(_c(v), path, "string"))


def get_double(v, path: str) -> Column:
    """A JSON number field as double, null for text, booleans and other types."""
    return F.when(is_number(v, path), F.try_variant_get(_c(v), path, "double"))


def get_long(v, path: str) -> Column:
    """A JSON integer field as bigint; null for fractions, text and integers out of range."""
    return F.when(is_integer(v, path), F.try_variant_get(_c(v), path, "bigint"))


def get_int(v, path: str) -> Column:
    return F.when(is_integer(v, path), F.try_variant_get(_c(v), path, "int"))


def get_time(v, path: str) -> Column:
    """An ISO-8601 time written as a JSON string, in the session's time zone unless it names one; else null."""
    text = get_string(v, path)
    return F.when(text.rlike(_ISO_TIME), F.try_to_timestamp(F.regexp_replace(F.upper(text), ",", ".")))


def get_json(v, path: str) -> Column:
    """The field re-serialised as compact JSON text."""
    return F.to_json(field(v, path))


def object_or_empty(v, path: str) -> Column:
    """The field when it is an object, else an empty object (as a variant)."""
    return F.when(is_object(v, path), field(v, path)).otherwise(F.parse_json(F.lit("{}")))


def key_text(binary_col="key") -> Column:
    """Record key as text; null when the key is null, empty or not valid UTF-8."""
    return F.nullif(utf8_text(binary_col), F.lit(""))
