"""SQL expressions for parsing ERP product labels, formatted as ``[CODE] Name`` or ``Name``."""

from __future__ import annotations

# All Unicode whitespace characters (the highest is U+3000). Spark's trim only strips U+0020.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def product_code(label: str) -> str:
    """Extract the trimmed code from the leading brackets, or ``''`` if there is none."""
    raw_code = f"substr(substring_index({label}, ']', 1), 2)"
    return f"if({_has_code(label)}, btrim({raw_code}, '{WHITE_SPACE}'), '')"


def product_name(label: str) -> str:
    """Extract the trimmed name after the code, or the full untrimmed label if it has no code."""
    raw_name = f"substr({label}, instr({label}, ']') + 1)"
    return f"if({_has_code(label)}, btrim({raw_name}, '{WHITE_SPACE}'), {label})"


def _has_code(label: str) -> str:
    return f"startswith({label}, '[') AND contains({label}, ']')"
