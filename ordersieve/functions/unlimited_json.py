"""A strict parser for a single JSON object, with no limits on nesting depth or field name length."""

import json
import re

_TOKEN = re.compile(
    r"""[ \t\n\r]*+(?:
        (?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
      | (?P<scalar>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null)
      | (?P<sign>.))""",
    re.VERBOSE | re.DOTALL,
)
_VALUE_START_TOKENS = {"string", "scalar", "{", "["}
_CLOSERS = {"{": "}", "[": "]"}


def parse_top_level_fields(payload: str) -> list[tuple[str, str]] | None:
    """Return (name, first raw value token) for each top-level field, or None if the payload isn't one JSON object."""
    fields = []
    bracket_stack = []
    expected = {"{"}
    field_name = ""
    for token in _TOKEN.finditer(payload.rstrip(" \t\n\r")):
        text = token[token.lastgroup]
        token_type = text if token.lastgroup == "sign" else token.lastgroup
        if token_type == "string" and "name" in expected:
            field_name, expected = text, {":"}
        elif token_type not in expected:
            return None
        elif token_type in (":", ","):
            expected = (
                {"name"}
                if token_type == "," and bracket_stack[-1] == "}"
                else _VALUE_START_TOKENS
            )
        else:
            if token_type in _VALUE_START_TOKENS and len(bracket_stack) == 1:
                fields.append((decode_json_string(field_name), text))
            expected = _consume_value_token(token_type, bracket_stack)
    return None if expected else fields


def decode_json_string(literal: str) -> str:
    """Decode a JSON string literal, replacing unpaired surrogates with a question mark."""
    return json.loads(literal).encode(errors="replace").decode()


def _consume_value_token(token_type: str, bracket_stack: list[str]) -> set[str]:
    """Update the stack of closing brackets for this token and return the token types that may follow."""
    if token_type in _CLOSERS:
        bracket_stack.append(_CLOSERS[token_type])
        return (
            {bracket_stack[-1], "name"}
            if token_type == "{"
            else {bracket_stack[-1], *_VALUE_START_TOKENS}
        )
    if token_type == bracket_stack[-1]:
        bracket_stack.pop()
    return {",", bracket_stack[-1]} if bracket_stack else set()
