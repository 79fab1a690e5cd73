"""Decode raw JSON lines into typed rows and validate each one.

A *record* is a row whose text is a JSON object with an integer ``id``; other rows are *unreadable*.
A record is *invalid* if a field does not match its type or is too long for its target column, and
*valid* otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from yardledger.functions.field_types import FieldType
from yardledger.models import Model
from yardledger.operators.documents import Field, with_fields

_ID_FIELD = Field.of("id", FieldType.INTEGER, "source_id")

_REJECTION_REASON_EXPR = """
    CASE WHEN source_id IS NULL THEN 'unreadable'
         WHEN bad_field IS NOT NULL THEN 'bad_value'
         WHEN long_field IS NOT NULL THEN 'too_long'
    END AS fault"""


def decode(raw_df: DataFrame, model: Model) -> DataFrame:
    """Add ``source_id``, the model's typed columns and validation results to every extract row.

    ``fault`` is ``unreadable``, ``bad_value``, ``too_long`` or NULL for a valid record.
    ``bad_field`` and ``long_field`` hold the alphabetically first JSON key with that error.
    An unset foreign key decodes to 0 but references no record; ``has_KEY`` flags whether it is set.
    """
    foreign_keys = [
        f.key for f in model.fields if f.type in (FieldType.PAIR, FieldType.PRODUCT)
    ]
    flag_fields = [
        Field.of(key, FieldType.PAIR_IS_SET, f"has_{key}") for key in foreign_keys
    ]
    typed_df = with_fields(raw_df, "raw", [_ID_FIELD, *model.fields, *flag_fields])
    type_checks = {field.key: f"{field.columns[0]} IS NULL" for field in model.fields}
    length_checks = {
        field.key: _build_overflow_condition(field, model) for field in model.fields
    }
    return typed_df.selectExpr(
        "* EXCEPT (is_json)",
        f"{_build_first_matching_key_expr(type_checks)} AS bad_field",
        f"{_build_first_matching_key_expr(length_checks)} AS long_field",
    ).selectExpr("*", _REJECTION_REASON_EXPR)


def filter_readable_records(decoded_df: DataFrame) -> DataFrame:
    """Keep the rows that have a ``source_id``, whether or not they are valid."""
    return decoded_df.filter("source_id IS NOT NULL")


def filter_valid_records(decoded_df: DataFrame) -> DataFrame:
    """Keep the records that passed validation."""
    return decoded_df.filter("fault IS NULL")


def drop_raw_text_from_valid_records(decoded_df: DataFrame) -> DataFrame:
    """Set ``raw`` to NULL for valid records, which halves the size of a materialized copy."""
    return decoded_df.withColumn("raw", expr("if(fault IS NULL, NULL, raw)"))


def _build_overflow_condition(field: Field, model: Model) -> str:
    limits = model.table.max_lengths if model.table else {}
    checks = [
        f"length({name}) > {limits[name]}" for name in field.columns if name in limits
    ]
    return f"{field.columns[0]} IS NOT NULL AND ({' OR '.join(checks) or 'false'})"


def _build_first_matching_key_expr(conditions: Mapping[str, str]) -> str:
    key_exprs = [
        f"if({condition}, '{key}', NULL)"
        for key, condition in sorted(conditions.items())
    ]
    return f"if(source_id IS NULL, NULL, coalesce({', '.join([*key_exprs, 'NULL::string'])}))"
