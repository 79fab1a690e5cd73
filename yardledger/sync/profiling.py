"""Profile the data the ERP actually sends, which may differ from the declared models."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from yardledger.functions.field_types import FieldType
from yardledger.functions.json_values import JsonValue
from yardledger.models import Model
from yardledger.operators.joins import lookup_join
from yardledger.operators.ranking import top_n_per_group
from yardledger.runtime import materialize
from yardledger.sync.extracts import Extracts
from yardledger.sync.records import filter_readable_records


def profile_fields(extracts: Extracts, models: Sequence[Model]) -> DataFrame:
    """Count records and unset values by model, top-level key and JSON type."""
    records_df = _union_tables(
        {model: _parse_variant_records(extracts, model) for model in models}, "document"
    )
    members_df = records_df.sparkSession.tvf.variant_explode(col("document").outer())
    value = JsonValue("value")
    counts_df = materialize(
        records_df.lateralJoin(members_df)
        .groupBy("model", expr("key AS field"), expr(f"{value.type_name} AS json_type"))
        .agg(
            expr("count(*) AS record_count"),
            expr(f"count_if({value.is_unset}) AS unset_count"),
        )
    )
    # Every record has exactly one numeric id, so the id count is the model's record count.
    totals_df = counts_df.filter("field = 'id'").selectExpr(
        "model", "record_count AS model_records"
    )
    return lookup_join(counts_df, totals_df, "model")


def sample_records(
    extracts: Extracts, models: Sequence[Model], per_model: int = 2
) -> DataFrame:
    """Return the latest raw text for each model's ``per_model`` lowest ids without shuffling it."""
    dfs_by_model = {
        model: filter_readable_records(extracts.decoded(model.only()))
        for model in models
    }
    latest_df = (
        _union_tables(dfs_by_model, "source_id", "seq")
        .groupBy("model", "source_id")
        .agg(expr("max(seq) AS seq"))
    )
    sample_keys_df = broadcast(
        top_n_per_group(latest_df, ["model"], ["source_id"], per_model)
    )
    raw_df = _union_tables(
        {model: extracts.source.extract(model) for model in models}, "seq", "raw"
    )
    return raw_df.join(sample_keys_df, ["model", "seq"]).select(
        "model", "source_id", "seq", "raw"
    )


def extract_field_json(extracts: Extracts, model: Model) -> DataFrame:
    """Return each record's declared fields as compact JSON text, with NULL for missing keys."""
    json_exprs = [
        f"{JsonValue.member('raw', 'document', f.key).json} AS {f.key}"
        for f in model.fields
    ]
    return _parse_variant_records(extracts, model).selectExpr(
        "seq", "source_id", *json_exprs
    )


def unpivot_decoded_fields(
    extracts: Extracts,
    models: Sequence[Model],
    field_type: FieldType,
    columns: Sequence[str],
) -> DataFrame:
    """Return one row per record and field of ``field_type``, with decoded values in ``columns``."""
    dfs_by_model = {}
    for model in models:
        if fields := [field for field in model.fields if field.type is field_type]:
            stack_args = ", ".join(
                f"'{field.key}', {', '.join(field.columns)}" for field in fields
            )
            stack_expr = (
                f"stack({len(fields)}, {stack_args}) AS (field, {', '.join(columns)})"
            )
            records_df = filter_readable_records(
                extracts.decoded(model.only(*(field.key for field in fields)))
            )
            dfs_by_model[model] = records_df.selectExpr("seq", stack_expr)
    return _union_tables(dfs_by_model, "*")


def _parse_variant_records(extracts: Extracts, model: Model) -> DataFrame:
    """Parse each record as a VARIANT. ``explode`` keeps the filter from re-parsing the JSON."""
    raw_df = extracts.source.extract(model)
    parsed_df = raw_df.selectExpr(
        "*", "explode(array(try_parse_json(raw))) AS document"
    )
    source_id = JsonValue.member("raw", "document", "id").integer
    return filter_readable_records(
        parsed_df.selectExpr("*", f"{source_id} AS source_id")
    )


def _union_tables(dfs_by_model: dict[Model, DataFrame], *columns: str) -> DataFrame:
    dfs = (
        df.selectExpr(f"'{m.name}' AS model", *columns)
        for m, df in dfs_by_model.items()
    )
    return reduce(DataFrame.unionByName, dfs)
