"""Strict RFC 8259 validation and parsing of JSON string columns.

Spark's built-in JSON functions each deviate from the standard: they accept single quotes or trailing
text, reject duplicate keys, cannot distinguish ``5`` from ``"5"``, or fail on deep nesting and on long
numbers and keys. These expressions handle those cases and run entirely inside the JVM.

To query a document, call :func:`parse_document` on it once. It returns a *node*: a string whose
first character identifies its JSON type. The other functions in this module extract members,
elements, strings and numbers from nodes.
"""

import json
import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    btrim,
    concat,
    from_json,
    get,
    json_array_length,
    least,
    left,
    length,
    lit,
    map_entries,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

# RFC 8259 tokens. Quantifiers are possessive, so matching takes linear time and does not grow the stack.
_WHITESPACE = r"[ \t\n\r]*+"
_CHARACTERS = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+'
_STRING = f'"{_CHARACTERS}"'
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_SCALAR = f"{_STRING}|{_NUMBER}|true|false|null"


def _value_pattern(depth: int) -> str:
    """Build a regex for one JSON value with at most ``depth`` levels of nested objects and arrays."""
    if depth == 0:
        return f"(?:{_SCALAR})"
    inner = _value_pattern(depth - 1) + _WHITESPACE
    object_pattern = rf"\{{{_WHITESPACE}(?:{_STRING}{_WHITESPACE}:{_WHITESPACE}{inner}(?:,{_WHITESPACE}(?!\}})|(?=\}})))*+\}}"
    array_pattern = rf"\[{_WHITESPACE}(?:{inner}(?:,{_WHITESPACE}(?!\])|(?=\])))*+\]"
    return f"(?:{_SCALAR}|{object_pattern}|{array_pattern})"


_SHALLOW_DOCUMENT = rf"\A{_WHITESPACE}{_value_pattern(2)}{_WHITESPACE}\z"
_ONLY_TOKENS = rf"\A(?:[ \t\n\r{{}}\[\],:]++|{_SCALAR})*+\z"
# Each pattern resumes at the end of the previous match. Group 1 is the skipped text, with keys and strings intact.
_NEXT_STRING_VALUE = rf'\G((?:[^"]++|{_STRING}{_WHITESPACE}:)*+)({_STRING})'
_NEXT_NUMBER = rf'\G((?:[^"0-9-]++|{_STRING})*+)({_NUMBER})'
_NEXT_VALUE = rf'\G((?:[^"0-9-]++|{_STRING}{_WHITESPACE}:)*+)(?:("){_CHARACTERS}"|{_NUMBER}(?![0-9.eE+-]))'
# The sentinel is random, so input cannot spoof it and it reliably marks the end of a document.
_END_SENTINEL = uuid.uuid4().hex

# Spark's parser rejects more than 1,000 nesting levels or digits, and keys longer than 50,000 bytes.
_SAFE_LENGTH = 1_000
_SAFE_DEPTH = 500
_SAFE_NAME = 10_000
_UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}
_CHARACTER = r'(?:[^"\\]|\\.)'
_NEXT_LONG_KEY = rf'\G((?:[^"]++|"{_CHARACTER}{{0,{_SAFE_NAME}}}+"|{_STRING}(?!{_WHITESPACE}:))*+)({_STRING})'
_BRACKET_OR_REST = rf'[\[\]{{}}]|(?:[^"\[\]{{}}]++|{_STRING})++'
_LONG_NAME = f"name-{_END_SENTINEL}"
_ITS_VALUE = f"value-{_END_SENTINEL}"

# The JSON grammar as a pushdown automaton: the top state and the next token map to the states that replace it.
# Tokens are the brackets, comma and colon, s for a string and v for any other scalar. Each state expects:
# D: the document, E: end of input; A: an array's first element, B: a later element, a: the token after an element;
# O: an object's first key, K: a later key, k: the colon, V: the value, o: the token after a member.
_STATE_AFTER_VALUE = {"D": "E", "A": "a", "B": "a", "V": "o"}
_PUSHED_STATE_BY_TOKEN = {"s": "", "v": "", "[": "A", "{": "O"}
_GRAMMAR_TRANSITIONS = {
    state + token: pushed_state + next_state
    for state, next_state in _STATE_AFTER_VALUE.items()
    for token, pushed_state in _PUSHED_STATE_BY_TOKEN.items()
}
_GRAMMAR_TRANSITIONS |= {
    "A]": "",
    "a]": "",
    "a,": "B",
    "O}": "",
    "o}": "",
    "o,": "K",
    "Os": "k",
    "Ks": "k",
    "k:": "V",
}


def is_json(text: Column) -> Column:
    """Check that text is exactly one JSON value of any depth and length; null for null. Duplicate keys are allowed.

    A single regex handles the common case of shallow documents. For deeper ones, a regex validates the
    tokens and Spark's parser validates the nesting: only a single, balanced value gives ``[text]`` length 1
    and ``[text,0]`` length 2. If the parser rejects text that is long enough to have hit one of its
    limits, validation falls back to a token-by-token check.
    """
    is_balanced = _array_length_with_suffix(text, "]").eqNullSafe(
        1
    ) & _array_length_with_suffix(text, ",0]").eqNullSafe(2)
    passes_fallback = (length(text) > _SAFE_LENGTH) & _matches_grammar(text)
    return text.rlike(_SHALLOW_DOCUMENT) | (
        text.rlike(_ONLY_TOKENS) & (is_balanced | passes_fallback)
    )


def json_kind(text: Column) -> Column:
    """Return the JSON type of the text, ``missing`` for null, or ``invalid`` for malformed JSON."""
    return (
        when(text.isNull(), "missing")
        .when(is_json(text), node_kind(_trim_whitespace(text)))
        .otherwise("invalid")
    )


def skeleton(text: Column) -> Column:
    """Replace each string value with ``"0"`` and each number with ``0``, without changing JSON validity.

    Documents with the same layout share a skeleton, so they can be grouped and counted before parsing.
    """
    return regexp_replace(text, _NEXT_VALUE, r"$1$2\0$2")


def to_variant(text: Column) -> Column:
    """Parse JSON into a variant, returning null if it is malformed or has duplicate keys.

    This takes one pass while nodes take several, so try it first on large datasets.
    """
    with_sentinel = try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))
    index = when(try_variant_get(with_sentinel, "$[1]", "string") == _END_SENTINEL, 0)
    # Both uses of with_sentinel are unconditional, which lets Spark parse it only once.
    return get(array(try_variant_get(with_sentinel, "$[0]", "variant")), index)


def variant_string(value: Column) -> Column:
    """Return the value of a string variant, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def variant_double(value: Column) -> Column:
    """Return a numeric variant as a double, or null for any other type, including quoted numbers."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def parse_document(text: Column) -> Column:
    """Return the root node of a JSON document, or null if the text is not valid JSON.

    Each string value is prefixed with a quote, which survives decoding and distinguishes strings from
    other types. Numbers are then quoted to preserve their digits instead of converting them to doubles.
    A key too long for Spark's parser is moved into the value of an extra member just before the original.
    """
    strings_marked = regexp_replace(
        _trim_whitespace(text), _NEXT_STRING_VALUE, r'$1"\\$2'
    )
    numbers_quoted = regexp_replace(strings_marked, _NEXT_NUMBER, '$1"$2"')
    long_keys_moved = regexp_replace(
        numbers_quoted, _NEXT_LONG_KEY, f'$1"{_LONG_NAME}":$2,"{_ITS_VALUE}"'
    )
    node = when(length(text) <= _SAFE_LENGTH, numbers_quoted).otherwise(
        transform(array(long_keys_moved), _truncate_nesting)[0]
    )
    return when(is_json(text), node)


def node_kind(node: Column) -> Column:
    """Return a node's JSON type: ``object``, ``array``, ``string``, ``boolean``, ``null`` or ``number``."""
    first_char = substring(node, 1, 1)
    return (
        when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char == '"', "string")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char != "n", "number")
        .otherwise("null")
    )


def members(node: Column, *keys: str) -> Column:
    """Return a struct of the nodes for ``keys``, or null for a non-object. Duplicate keys use the last value."""
    schema = StructType([StructField(key, StringType()) for key in keys])
    return from_json(
        when(node.startswith("{"), node), schema, _UNLIMITED_STRING_OPTIONS
    )


def object_entries(node: Column) -> Column:
    """Return an object's members as an array of ``(key, value)`` in document order, including duplicate keys."""

    def restore_long_keys(entries: Column) -> Column:
        def restore_key(entry: Column, index: Column) -> Column:
            key = when(
                entry["key"] == _ITS_VALUE, get(entries, index - 1)["value"]
            ).otherwise(entry["key"])
            return entry.withField("key", key)

        return F.filter(
            transform(entries, restore_key), lambda entry: entry["key"] != _LONG_NAME
        )

    parsed = map_entries(
        from_json(
            when(node.startswith("{"), node),
            "map<string,string>",
            _UNLIMITED_STRING_OPTIONS,
        )
    )
    return transform(array(parsed), restore_long_keys)[0]


def deduplicate_entries(entries: Column) -> Column:
    """Deduplicate the result of :func:`object_entries`, keeping the last entry for each key."""
    keys = entries["key"]
    deduplicated = F.filter(
        entries,
        lambda entry, index: ~array_contains(
            F.slice(keys, index + 2, size(keys)), entry["key"]
        ),
    )
    return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
        deduplicated
    )


def array_elements(node: Column) -> Column:
    """Return an array's elements as nodes, or null if ``node`` is not an array."""
    return from_json(
        when(node.startswith("["), node), "array<string>", _UNLIMITED_STRING_OPTIONS
    )


def string_value(node: Column) -> Column:
    """Return the decoded value of a string node, or null for any other type."""
    return when(node.startswith('"'), substr(node, lit(2)))


def number_text(node: Column) -> Column:
    """Return the literal text of a number node, or null for any other type, including quoted numbers."""
    return when(node_kind(node) == "number", node)


def _trim_whitespace(text: Column) -> Column:
    return btrim(text, lit(" \t\n\r"))


def _array_length_with_suffix(text: Column, suffix: str) -> Column:
    return json_array_length(concat(lit("["), text, lit(suffix)))


def _matches_grammar(text: Column) -> Column:
    """Check that text forms exactly one JSON value, assuming all of its tokens are valid."""
    tokens = regexp_replace(
        regexp_replace(text, _STRING, '"'), f"{_NUMBER}|true|false|null", "v"
    )
    transitions = from_json(lit(json.dumps(_GRAMMAR_TRANSITIONS)), "map<string,string>")

    def apply_transition(stack: Column, token: Column) -> Column:
        return concat(
            try_element_at(transitions, concat(left(stack, lit(1)), token)),
            substr(stack, lit(2)),
        )

    return aggregate(
        split(translate(tokens, '" \t\n\r', "s"), ""), lit("D"), apply_transition
    ).eqNullSafe("E")


def _truncate_nesting(node: Column) -> Column:
    """Drop content nested beyond ``_SAFE_DEPTH`` if the node is too deep for Spark's parser.

    Reaching that content would take as many nested :func:`members` calls, so no caller is affected in practice.
    """

    def consume_segment(state: Column, segment: Column) -> Column:
        depth = (
            state["depth"]
            + segment.isin("[", "{").cast("int")
            - segment.isin("]", "}").cast("int")
        )
        within_limit = least(depth, state["depth"]) < _SAFE_DEPTH
        text = when(within_limit, concat(state["text"], segment)).otherwise(
            state["text"]
        )
        return struct(depth.alias("depth"), text.alias("text"))

    initial_state = struct(lit(0).alias("depth"), lit("").alias("text"))
    truncated = aggregate(
        regexp_extract_all(node, lit(_BRACKET_OR_REST), 0),
        initial_state,
        consume_segment,
    )["text"]
    return when(_array_length_with_suffix(node, "]").isNotNull(), node).otherwise(
        truncated
    )
