"""Typed access to fields of JSON text parsed once into a VARIANT column.

Each message is parsed with ``try_parse_json`` a single time.  The fields a
job needs are then pulled out in one projection (``variant_get``), together
with their JSON kind: the first character of the field written back as JSON
(``"`` string, ``{`` object, ``[`` array, ``t``/``f`` boolean, ``n`` null,
anything else a number).  That costs far less than inferring a full type.
Values are derived from those columns in a later projection, so no field is
extracted twice per row however many rules read it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal number written as text: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent; surrounding blanks allowed.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _pair(text: Column) -> Column:
    """The text as the first of two array elements, the second being its checksum.

    The parser stops after the first value.  Anything after a first value in the text would
    keep the checksum from being the second element.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def _whole(pair: Column, text: Column) -> Column:
    return F.when(F.try_variant_get(pair, "$[1]", "bigint") == F.xxhash64(text), F.variant_get(pair, "$[0]", "variant"))


def parse(text: Column) -> Column:
    """JSON text to VARIANT; null for text that is not one complete JSON value."""
    return _whole(_pair(text), text)


def with_parsed(df: DataFrame, text: str, name: str) -> DataFrame:
    """Adds column ``text`` as VARIANT, like :func:`parse`, with a single parse per row.

    Objects may repeat a key; its last value counts.
    """
    conf, key = df.sparkSession.conf, "spark.sql.variant.allowDuplicateKeys"
    before = conf.get(key)
    conf.set(key, "true")  # read when the expression is built
    try:
        pairs = df.withColumn("_pair", _pair(F.col(text)))
    finally:
        conf.set(key, before)
    return pairs.withColumn(name, _whole(F.col("_pair"), F.col(text))).drop("_pair")


def kind(v: Column) -> Column:
    """JSON kind of a VARIANT as one character; null when the value is absent."""
    return F.substring(F.to_json(v), 1, 1)


def root_kind(text: Column, parsed: Column) -> Column:
    """JSON kind of a whole message: its first non-blank character, when it parsed."""
    return F.when(parsed.isNotNull(), F.regexp_extract(text, r"^\s*(\S)", 1))


def with_fields(df: DataFrame, source: str, paths: Mapping[str, str]) -> DataFrame:
    """Adds ``_f_<name>`` (the field as VARIANT, SQL null when absent) and ``_t_<name>`` (its JSON kind)."""
    fields = df.withColumns({f"_f_{n}": F.variant_get(F.col(source), p, "variant") for n, p in paths.items()})
    return fields.withColumns({f"_t_{n}": kind(F.col(f"_f_{n}")) for n in paths})


def drop_fields(df: DataFrame, names) -> DataFrame:
    return df.drop(*[f"_f_{n}" for n in names], *[f"_t_{n}" for n in names])


def f(name: str) -> tuple[Column, Column]:
    """The (value, type) columns of field ``name`` added by :func:`with_fields`."""
    return F.col(f"_f_{name}"), F.col(f"_t_{name}")


def is_object(t: Column) -> Column:
    return F.coalesce(t == "{", F.lit(False))


def is_string(t: Column) -> Column:
    return F.coalesce(t == '"', F.lit(False))


def is_number(t: Column) -> Column:
    return F.coalesce(~t.isin('"', "{", "[", "t", "f", "n"), F.lit(False))


def is_boolean(t: Column) -> Column:
    return F.coalesce(t.isin("t", "f"), F.lit(False))


def is_array(t: Column) -> Column:
    return F.coalesce(t == "[", F.lit(False))


def as_text(v: Column, t: Column) -> Column:
    """The text of a JSON string; null for every other type."""
    return F.when(is_string(t), F.variant_get(v, "$", "string"))


def as_number(v: Column, t: Column) -> Column:
    """A JSON number as a double; null for every other type."""
    return F.when(is_number(t), F.try_variant_get(v, "$", "double"))


def as_boolean(v: Column, t: Column) -> Column:
    """A JSON boolean; null for every other type."""
    return F.when(is_boolean(t), F.variant_get(v, "$", "boolean"))


def decimal_text_value(s: Column) -> Column:
    """A string holding a decimal number, as a double; null otherwise."""
    return F.when(s.rlike(DECIMAL_TEXT), F.trim(s).try_cast("double"))


def lenient_number(v: Column, t: Column) -> Column:
    """A JSON number, boolean (1.0 / 0.0) or decimal text as a double, else null."""
    return F.when(is_number(t) | is_boolean(t), F.try_variant_get(v, "$", "double")).when(
        is_string(t), decimal_text_value(F.variant_get(v, "$", "string"))
    )


def lenient_integer(v: Column, t: Column) -> Column:
    """A JSON number, boolean (1 / 0) or decimal text truncated toward zero to a long, else null."""
    return lenient_number(v, t).try_cast("bigint")


def truthy_non_object(v: Column, t: Column) -> Column:
    """True for a value that is truthy but not an object.

    Such a value cannot be read as a location: a non-empty string, a non-zero
    number, ``true`` or a non-empty array.  Null, ``false``, ``0``, ``""``,
    ``[]`` and every object give false.
    """
    return F.coalesce(
        F.when(is_string(t), F.variant_get(v, "$", "string") != "")
        .when(is_number(t), F.try_variant_get(v, "$", "double") != 0.0)
        .when(is_boolean(t), F.variant_get(v, "$", "boolean"))
        .when(is_array(t), F.array_size(F.try_variant_get(v, "$", "array<variant>")) > 0)
        .otherwise(F.lit(False)),
        F.lit(False),
    )


def text_list(v: Column, t: Column) -> Column:
    """The strings of a JSON array joined by ',' in order; '' when it has none; null unless an array."""
    arr = F.try_variant_get(v, "$", "array<variant>")
    texts = F.filter(
        F.transform(arr, lambda e: F.when(is_string(kind(e)), F.variant_get(e, "$", "string"))),
        lambda e: e.isNotNull(),
    )
    return F.when(is_array(t), F.array_join(texts, ","))


def keep_rows(df: DataFrame, cond: Column) -> DataFrame:
    """Rows of ``df`` where ``cond`` holds, kept after the projections that compute it.

    A plain filter on columns derived from the parsed VARIANT would be pushed
    below those projections with the parse inlined into it, and filters do not
    share common subexpressions, so each message would be parsed several
    times.  Selecting through a generator keeps the filter where it is.
    """
    return df.select(F.inline(F.when(cond, F.array(F.struct(*[F.col(c) for c in df.columns])))))
