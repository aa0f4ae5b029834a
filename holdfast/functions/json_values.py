"""Strict parsing of untrusted JSON with Spark's built-in parser.

``from_json`` ignores trailing text after the first value and does not distinguish ``7`` from
``"7"``; variants reject duplicate keys and lose key order. There are two workarounds:

* Every string is prefixed with a marker before parsing, so a value read as text retains its JSON
  type. This module calls such text a *token*; a JSON null is a null token.
* The document is wrapped in an array that ends with the document's hash as a sentinel. The parser
  only reaches the sentinel if the document is exactly one value.

Inputs that may exceed the parser's size limits go through a separate branch, which falls back to a
Python parser for those that Spark rejects. All other inputs stay in the JVM.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_size,
    arrow_udf,
    coalesce,
    col,
    concat,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    ltrim,
    map_entries,
    map_keys,
    map_values,
    octet_length,
    replace,
    reverse,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from holdfast.functions import oversized_json
from holdfast.functions.numbers import parse_number
from holdfast.functions.oversized_json import ITS_VALUE, LONG_NAME, MARK

# Pickle the module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(oversized_json)

# Parser limits: nesting depth 1,000, 1,000 digits across a number's three parts, key length 50,000.
_MAX_SAFE_DEPTH = 990
_MAX_SAFE_DIGITS = 300
_MAX_SAFE_BYTES = 49_000
_JSON_WHITESPACE = " \t\n\r"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}

# After escaped backslashes and quotes are rewritten as Unicode escapes, every remaining quote opens
# or closes a string. The marker is a space, which the parser ignores after a closing quote.
_STRING_MARKER_REPLACEMENTS = {"\\\\": "\\u005c", '\\"': "\\u0022", '"': '"' + MARK}


def with_parsed_json(df: DataFrame, column: str) -> DataFrame:
    """Add ``document``, a ``struct<is_array, tokens>``; null unless the text is one JSON value.

    ``tokens`` holds an array's elements, or the value itself otherwise. ``df`` is scanned twice.
    """

    @arrow_udf("array<string>")
    def reparse(texts: pa.Array) -> pa.Array:
        tokens = [
            text and oversized_json.parse_tokens(text) for text in texts.to_pylist()
        ]
        return pa.array(tokens, pa.list_(pa.string()))

    text = col(column)
    is_oversized = _is_oversized(text)
    regular_df, oversized_df = (
        df.filter(condition).withColumn("document", _parse_tokens(text))
        for condition in (~is_oversized, is_oversized)
    )
    fallback_tokens = reparse.asNondeterministic()(when(isnull("document"), text))
    oversized_df = oversized_df.withColumn(
        "document", coalesce("document", fallback_tokens)
    )
    document = struct(
        _is_array(text).alias("is_array"), col("document").alias("tokens")
    )
    parsed_df = regular_df.union(oversized_df)
    return parsed_df.withColumn("document", when(isnotnull("document"), document))


def _is_oversized(text: Column) -> Column:
    n_bytes = octet_length(text)
    n_containers = n_bytes - octet_length(replace(replace(text, lit("[")), lit("{")))
    has_long_number = text.rlike(rf"\d(?<!\d\d)\d{{{_MAX_SAFE_DIGITS}}}")
    exceeds_safe_limits = (
        (n_bytes > _MAX_SAFE_BYTES) | (n_containers > _MAX_SAFE_DEPTH) | has_long_number
    )
    return text.isNotNull() & (n_bytes > _MAX_SAFE_DEPTH) & exceeds_safe_limits


def _is_array(text: Column) -> Column:
    return ltrim(text, lit(_JSON_WHITESPACE)).startswith("[")


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Bind an expensive expression to a lambda variable so that it is evaluated only once."""
    return transform(array(value), func)[0]


def _parse_tokens(text: Column) -> Column:
    marked = text
    for old, new in _STRING_MARKER_REPLACEMENTS.items():
        marked = replace(marked, lit(old), lit(new))
    is_array = _is_array(text)
    as_array = when(is_array, marked).otherwise(concat(lit("["), marked, lit("]")))
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), as_array, lit(",["), sentinel, lit("]]"))

    def unwrap(parsed: Column) -> Column:
        tokens = get(parsed, 0)
        has_sentinel = get(parsed, 1) == array(sentinel)
        is_single_value = has_sentinel & (is_array | (array_size(tokens) == 1))
        return when(is_single_value, tokens)

    return _let(
        from_json(wrapped, "array<array<string>>", _STRICT_JSON_OPTIONS), unwrap
    )


def is_object(token: Column) -> Column:
    """Return whether a token is a JSON object; never null."""
    return coalesce(token.startswith("{"), lit(False))


def members(token: Column) -> Column:
    """Parse an object into ``struct<names, values>``, two token arrays in document order."""

    def split_entries(parsed: Column) -> Column:
        names = map_keys(parsed)
        values = map_values(parsed)

        def merge_long_name_entries(entries: Column) -> Column:
            def restore_key(entry: Column, index: Column) -> Column:
                long_name = when(entry["key"] == ITS_VALUE, entries[index - 1]["value"])
                return entry.withField("key", coalesce(long_name, entry["key"]))

            merged = F.filter(
                transform(entries, restore_key), lambda entry: entry["key"] != LONG_NAME
            )
            return struct(merged["key"].alias("names"), merged["value"].alias("values"))

        raw_members = struct(names.alias("names"), values.alias("values"))
        has_long_name = array_contains(names, LONG_NAME)
        return when(
            has_long_name, _let(map_entries(parsed), merge_long_name_entries)
        ).otherwise(raw_members)

    return _let(
        from_json(token, "map<string, string>", _STRICT_JSON_OPTIONS), split_entries
    )


def member_name_token(name: str) -> str:
    """Return the token that represents ``name`` in the output of ``members``."""
    return MARK + name


def select_members(members: Column, names: Sequence[str]) -> Column:
    """Select ``names`` as a struct keyed by ``member_name_token``, keeping the last duplicate."""
    reversed_names = reverse(members["names"])
    values = members["values"]
    n_members = array_size(reversed_names)

    def get_last_value(token: str) -> Column:
        position_from_end = array_position(reversed_names, token).cast("int")
        return get(values, n_members - position_from_end).alias(token)

    return struct(*[get_last_value(member_name_token(name)) for name in names])


def as_string(token: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(token.startswith(MARK), substr(token, lit(2)))


def as_number(token: Column) -> Column:
    """Return the value of a JSON number, or null for any other type."""
    return when(~token.startswith(MARK), parse_number(token))


def as_number_or_numeric_text(token: Column) -> Column:
    """Return the value of a JSON number or numeric string, or null for any other value."""
    return parse_number(coalesce(as_string(token), token))


def as_boolean_number(token: Column) -> Column:
    """Return 1 for true, 0 for false and null for any other value."""
    return when(token == "true", 1.0).when(token == "false", 0.0)
