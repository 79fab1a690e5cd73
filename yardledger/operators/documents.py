"""Extraction of declared fields from a column of possibly malformed JSON strings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame

from yardledger.functions.field_types import FieldType
from yardledger.functions.json_values import JsonValue

# With more text fields per group, the generated code would exceed the JVM's JIT method size limit.
_TEXTS_PER_GROUP = 3


@dataclass(frozen=True)
class Field:
    """A top-level JSON key, its type and its output columns."""

    key: str
    type: FieldType
    columns: tuple[str, ...]

    @classmethod
    def of(cls, key: str, field_type: FieldType, *columns: str) -> Field:
        """Create a field, defaulting to a single output column named after its key."""
        return cls(key, field_type, columns or (key,))


def with_fields(df: DataFrame, json_col: str, fields: Sequence[Field]) -> DataFrame:
    """Add the fields' output columns and ``is_json``, true if ``json_col`` is strictly valid JSON.

    A value that is not a JSON object is treated as an object with all fields missing.
    """
    parsed = df.selectExpr("*", f"try_parse_json({json_col}) AS _document")
    members = {
        f"_{f.key}": JsonValue.member(json_col, "_document", f.key) for f in fields
    }
    variants = {name: member.variant for name, member in members.items()}
    extracted = _project_with_pushdown_barrier(
        parsed, df.columns, {"is_json": "_document IS NOT NULL", **variants}
    )
    text_fields = [field for field in fields if field.type is FieldType.TEXT]
    other_fields = [field for field in fields if field.type is not FieldType.TEXT]
    for group in filter(None, [other_fields, *batched(text_fields, _TEXTS_PER_GROUP)]):
        expressions = {}
        for field in group:
            value = JsonValue(f"_{field.key}", members[f"_{field.key}"].as_written)
            expressions.update(zip(field.columns, field.type.read(value), strict=True))
        extracted = _project_with_pushdown_barrier(
            extracted, extracted.columns, expressions
        )
    return extracted.drop(*members)


def _project_with_pushdown_barrier(
    df: DataFrame, keep_cols: Sequence[str], expressions: dict[str, str]
) -> DataFrame:
    """Add columns and block predicate pushdown so that downstream filters reuse their values.

    Spark pushes a filter below a projection by inlining the projected expressions, which would
    reparse the JSON for every condition. Filters on a generator's output cannot be pushed below
    it, so the values are passed through a generator that yields exactly one row.
    """
    struct_args = ", ".join(
        f"'{name}', {expression}" for name, expression in expressions.items()
    )
    return df.selectExpr(
        *keep_cols, f"named_struct({struct_args}) AS _values"
    ).selectExpr(*keep_cols, "inline(array(_values))")
