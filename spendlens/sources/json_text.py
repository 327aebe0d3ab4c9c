"""Text-level JSON processing for input Spark's readers reject: deep nesting and duplicate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_SCALAR = rf"{_SPACE}(?>{_STRING}|{_NUMBER}|true|false|null){_SPACE}"
_MEMBER = rf"{_SPACE}{_STRING}{_SPACE}:{_SCALAR}"
_INNERMOST = rf"(?:\{{(?:{_MEMBER}(?:,{_MEMBER})*+|{_SPACE})\}}|\[(?:{_SCALAR}(?:,{_SCALAR})*+|{_SPACE})\])"
_UP_TO_INNERMOST = rf'\G((?:{_STRING}|[^"{{\[]++|(?!{_INNERMOST})[{{\[])*+){_INNERMOST}'

# Matches a scalar or a bracket, capturing its key (if any) and its first character.
_TOKEN = (
    rf"(?:({_STRING})\s*+:\s*+)?(?=([^\s,]))(?:{_STRING}|[{{}}\[\]]|[^\s,{{}}\[\]]++)"
)
_TYPE_BY_FIRST_CHARACTER = {
    '"': "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def collapse_nested_values(text: Column) -> Column:
    """Replace each well-formed object or array nested in a JSON object with `true`.

    The result is well-formed if and only if the input is. Each pass removes the innermost level.
    """

    def collapse_level(state: Column, _: Column) -> Column:
        collapsed = F.regexp_replace(state["inside"], _UP_TO_INNERMOST, "$1 true ")
        next_state = F.struct(
            collapsed.alias("inside"), state["inside"].alias("before")
        )
        return F.when(state["inside"] == state["before"], state).otherwise(next_state)

    brace_pos = F.instr(text, "{")
    initial = F.struct(
        F.substr(text, brace_pos + 1).alias("inside"), F.lit("").alias("before")
    )
    passes = F.regexp_extract_all(text, F.lit(r"[}\]]"), 0)
    return F.concat(
        F.left(text, brace_pos), F.aggregate(passes, initial, collapse_level)["inside"]
    )


def key_paths(text: Column) -> Column:
    """Return the `key_path` (a JSON Pointer) and `value_type` of each key in a well-formed object.

    Arrays are not traversed. For a duplicate key, only the last value and its nested keys are kept.
    """

    def visit_token(state: Column, token: Column) -> Column:
        parents = state["parents"]
        key = token["key"]
        first_char = token["first"]
        # The path is null inside an array, and the null propagates to all child paths.
        child = F.concat(
            F.get(parents, F.size(parents) - 1), F.lit("/"), _json_pointer_segment(key)
        )
        path = F.when(F.size(parents) == 0, "").when(key != "", child)
        return F.transform(
            F.array(path), lambda p: _next_parser_state(state, first_char, p)
        )[0]

    keys, first_chars = (
        F.regexp_extract_all(text, F.lit(_TOKEN), group) for group in (1, 2)
    )
    tokens = F.zip_with(
        keys, first_chars, lambda k, c: F.struct(k.alias("key"), c.alias("first"))
    )
    initial = F.struct(
        F.array().cast("array<string>").alias("parents"),
        F.array()
        .cast("array<struct<key_path: string, value_type: string>>")
        .alias("found"),
    )
    return F.aggregate(tokens, initial, visit_token)["found"]


def _next_parser_state(state: Column, first_char: Column, path: Column) -> Column:
    """Update the stack of open containers and the collected keys for the token at `path`."""
    parents = state["parents"]
    entries = state["found"]
    types = (
        F.when(first_char == char, name)
        for char, name in _TYPE_BY_FIRST_CHARACTER.items()
    )
    value_type = F.coalesce(*types, F.lit("number"))

    def is_outside_subtree(entry: Column) -> Column:
        return ~F.concat(entry["key_path"], F.lit("/")).startswith(
            F.concat(path, F.lit("/"))
        )

    is_duplicate = F.array_contains(entries["key_path"], path)
    other_entries = F.when(
        is_duplicate, F.filter(entries, is_outside_subtree)
    ).otherwise(entries)
    new_entry = F.array(
        F.struct(path.alias("key_path"), value_type.alias("value_type"))
    )
    next_parents = (
        F.when(first_char.isin("}", "]"), F.slice(parents, 1, F.size(parents) - 1))
        .when(
            first_char.isin("{", "["),
            F.concat(parents, F.array(F.when(first_char == "{", path))),
        )
        .otherwise(parents)
    )
    next_entries = F.when(path != "", F.concat(other_entries, new_entry)).otherwise(
        entries
    )
    return F.struct(next_parents.alias("parents"), next_entries.alias("found"))


def _json_pointer_segment(quoted_key: Column) -> Column:
    decoded = F.from_json(
        F.concat(F.lit("["), quoted_key, F.lit("]")), "array<string>"
    )[0]
    unquoted = quoted_key.substr(F.lit(2), F.length(quoted_key) - 2)
    key = F.when(quoted_key.contains("\\"), decoded).otherwise(unquoted)
    return F.replace(F.replace(key, F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1"))
