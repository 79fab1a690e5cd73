"""Extract a JSON member as compact text, preserving its original representation.

Spark's JSON functions round-trip numbers through doubles and escape non-BMP characters as surrogate
pairs. The SQL built here works around both, using built-in functions that support code generation.
"""

from __future__ import annotations

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'

# Boxing encodes the string "a" as "|a" and the number 1 as "1|", so numbers are never parsed.
_STRING_OR_NUMBER = rf'"({_STRING_CONTENT})"|(-?\d[\d.eE+-]*+)'
_BOXED_VALUE = rf'"?([\d.eE+-]++)\|"?|(")\|({_STRING_CONTENT}")'

# Matches a backslash unless it starts the Unicode escape for a backslash or half a surrogate pair.
_OTHER_BACKSLASH = r"\\(?!u005C|uD[89AB]..\\uD[C-F]|(?<=\\uD[89AB]..\\)uD[C-F])"


def extract_raw_member(text: str, key: str) -> str:
    """Build SQL to extract the raw number, array or object at a top-level ``key`` of ``text``."""
    boxed = f"""regexp_replace({text}, r'{_STRING_OR_NUMBER}', '"$2|$1"')"""
    member = f"get_json_object({boxed}, '$.|{key}')"
    return _join_surrogates(f"regexp_replace({member}, r'{_BOXED_VALUE}', '$1$2$3')")


def _join_surrogates(json_expr: str) -> str:
    """Decode surrogate pairs by re-escaping everything else and parsing it as one JSON string."""
    escaped_double_backslashes = rf"replace({json_expr}, r'\\', r'\u005C\u005C')"
    escaped_backslashes = rf"regexp_replace({escaped_double_backslashes}, r'{_OTHER_BACKSLASH}', r'\\u005C')"
    escaped_quotes = rf"""replace({escaped_backslashes}, '"', r'\u0022')"""
    return f"""get_json_object('"' || {escaped_quotes} || '"', '$')"""
