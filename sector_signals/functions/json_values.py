"""Strict parsing of untrusted JSON using Spark's variant type.

``from_json`` parses leniently and coerces types. These helpers do neither: malformed input is rejected
entirely, and a type mismatch returns null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    map_concat,
    map_contains_key,
    map_filter,
    raise_error,
    regexp_extract_all,
    schema_of_variant,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from sector_signals.functions.text import strip

_CHARSET_ERROR_MESSAGE = "The JVM's default charset must be UTF-8: start it with LC_ALL=C.UTF-8 or -Dfile.encoding=UTF-8."
_FALSY = ("false", "null", "0", "0.0", "-0.0", '""', "[]", "{}")
_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|-?[0-9][0-9.E+-]*+|[^"0-9-]++'


def with_parsed_json(df: DataFrame, output_col: str, text: Column | str) -> DataFrame:
    """Add a column with ``text`` parsed as a variant, or null where it is not exactly one JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an
    array and followed by its checksum, which is only the second element if there is no trailing content.
    For duplicate keys the last value is kept, as in browsers; Spark only exposes this as a session config.

    Spark decodes variant strings with the JVM's default charset, which would silently corrupt accents on a
    non-UTF-8 executor. An accented sentinel at the end of the array detects this and raises an error.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    checksum = xxhash64("_text")
    wrapped = try_parse_json(
        concat(lit("["), "_text", lit(","), checksum.cast("string"), lit(',"é"]'))
    )
    checksum_matches = try_variant_get("_wrapped", "$[1]", "bigint") == checksum
    is_utf8 = try_variant_get("_wrapped", "$[2]", "string") == "é"
    value = when(is_utf8, get_path("_wrapped", "$[0]")).otherwise(
        raise_error(_CHARSET_ERROR_MESSAGE)
    )
    return (
        df.withColumn("_text", strip(text))
        .withColumn("_wrapped", wrapped)
        .withColumn(output_col, when(checksum_matches, value))
        .drop("_text", "_wrapped")
    )


def get_path(value: Column | str, path: str) -> Column:
    """Extract the variant at a path. JSON null is preserved; only a missing value returns SQL null."""
    return try_variant_get(value, path, "variant")


def as_array(value: Column | str, path: str = "$") -> Column:
    """Extract the JSON array at a path as an array of variants."""
    return try_variant_get(value, path, "array<variant>")


def as_map(value: Column | str, path: str = "$") -> Column:
    """Extract the JSON object at a path as a map of variants."""
    return try_variant_get(value, path, "map<string,variant>")


def as_struct(value: Column | str, *keys: str) -> Column:
    """Convert a JSON object to a struct with one variant field per requested key; null for non-objects."""
    return try_variant_get(
        value, "$", "struct<" + ",".join(f"{key}:variant" for key in keys) + ">"
    )


def as_string(value: Column | str, path: str = "$") -> Column:
    """Extract the JSON string at a path. Numbers are not coerced to strings."""
    return when(
        _type_at(value, path) == "STRING", try_variant_get(value, path, "string")
    )


def as_integer(value: Column | str, path: str = "$") -> Column:
    """Extract the integer at a path; null if it is written with a fractional part."""
    return when(
        _type_at(value, path) == "BIGINT", try_variant_get(value, path, "bigint")
    )


def as_number(value: Column | str, path: str = "$") -> Column:
    """Extract any JSON number at a path as a double."""
    is_numeric = _type_at(value, path).rlike(r"\A(?:BIGINT|DECIMAL|DOUBLE)")
    return when(is_numeric, try_variant_get(value, path, "double"))


def is_truthy(value: Column) -> Column:
    """Return false for false, null, zero and an empty string, array or object; SQL null for a missing value."""
    return ~to_json(value).isin(*_FALSY)


def upsert_keys(target: Column, updates: Column) -> Column:
    """Upsert the non-null entries of ``updates`` into a map of variants."""
    non_null_updates = map_filter(updates, lambda _, value: value.isNotNull())
    unchanged = map_filter(
        target, lambda key, _: ~map_contains_key(non_null_updates, key)
    )
    return coalesce(map_concat(unchanged, non_null_updates), non_null_updates)


def to_canonical_json(value: Column | str) -> Column:
    """Return a canonical string that is equal for two variants if and only if their JSON values are equal.

    Variants already serialise with sorted keys and consistent escaping. Numbers are normalised so that
    ``1e3`` and ``1000`` compare equal, while large integers that round to the same double stay distinct.
    """

    def normalize_token(token: Column) -> Column:
        as_double = token.try_cast("double") + 0.0
        as_decimal = token.try_cast("decimal(38,6)")
        return when(as_double.isNull(), token).otherwise(
            concat_ws("~", as_double.cast("string"), as_decimal.cast("string"))
        )

    return array_join(
        transform(
            regexp_extract_all(to_json(value), lit(_TOKEN_PATTERN), 0), normalize_token
        ),
        "",
    )


def _type_at(value: Column | str, path: str) -> Column:
    return schema_of_variant(value if path == "$" else get_path(value, path))
