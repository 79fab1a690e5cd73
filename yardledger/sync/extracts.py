"""A source's extracts at each stage of a sync: decoded, filtered, deduplicated and merged.

A filter is a predicate on the decoded columns, and it *replaces* the default: only ``None`` selects
the default, and :data:`MATCH_ALL_FILTER` fetches every record. The defaults are:

* orders that are not cancelled;
* order lines whose order has at least one non-cancelled record;
* quants whose location has at least one record with internal usage.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from yardledger.functions.times import timestamp_literal
from yardledger.models import LOCATIONS, ORDER_LINES, ORDERS, PRODUCTS, QUANTS, Model
from yardledger.operators.joins import lookup_join
from yardledger.operators.merge import generate_surrogate_ids, upsert
from yardledger.operators.ranking import latest_per_key, with_row_number
from yardledger.runtime import materialize
from yardledger.sources import ExtractSource
from yardledger.sync.records import (
    decode,
    filter_valid_records,
    drop_raw_text_from_valid_records,
)

Filter = Column | str | None

MATCH_ALL_FILTER = "true"
NON_CANCELLED_ORDER_FILTER = "state != 'cancel'"

# Counts of unreadable rows, records that pass the filter, and invalid records among those.
FETCH_COUNT_EXPRS = (
    "count_if(source_id IS NULL) AS unreadable",
    "count_if(fetched) AS fetched",
    "count_if(fetched AND fault IS NOT NULL) AS faulty",
)

# Models filtered through a parent, mapped to (foreign key, parent model, parent predicate).
_PARENT_FILTERS = {
    ORDER_LINES: ("order_id", ORDERS.only("state"), NON_CANCELLED_ORDER_FILTER),
    QUANTS: ("location_id", LOCATIONS.only("usage"), "usage = 'internal'"),
}


@dataclass(frozen=True)
class Extracts:
    """The extracts of one source.

    Attributes:
        already_decoded: Decoded DataFrames that override the source, keyed by model name, such as
            a materialized copy or a micro-batch.
    """

    source: ExtractSource
    already_decoded: Mapping[str, DataFrame] = field(default_factory=dict)

    def using(self, model: Model, decoded_df: DataFrame) -> Extracts:
        """Return a copy that uses ``decoded_df`` as the model's decoded rows."""
        return Extracts(self.source, {**self.already_decoded, model.name: decoded_df})

    def decoded_once(self, model: Model) -> Extracts:
        """Return a copy with the model's decoded rows materialized for repeated reads."""
        return self.using(
            model, materialize(drop_raw_text_from_valid_records(self.decoded(model)))
        )

    def with_only(self, model: Model, ids_df: DataFrame) -> Extracts:
        """Return a copy with the model filtered to the given ids before its fields are decoded."""
        raw_id = expr("try_cast(get_json_object(raw, '$.id') AS bigint)")
        raw_df = self.source.extract(model).withColumn("id", raw_id)
        matched_df = lookup_join(raw_df, ids_df.toDF("id"), "id", "left_semi")
        return self.using(model, decode(matched_df.drop("id"), model))

    def decoded(self, model: Model) -> DataFrame:
        """Return every row of the extract with its typed columns and validation result."""
        if model.name in self.already_decoded:
            return self.already_decoded[model.name]
        return decode(self.source.extract(model), model)

    def current(self, model: Model) -> DataFrame:
        """Return the last ingested valid record for each id, ignoring filters."""
        return latest_per_key(filter_valid_records(self.decoded(model)))

    def marked(self, model: Model, where: Filter = None) -> DataFrame:
        """Return the decoded rows, flagging readable records that pass the filter as ``fetched``."""
        df = self.decoded(model)
        if where is None and model in _PARENT_FILTERS:
            key, parent, condition = _PARENT_FILTERS[model]
            parent_df = self.decoded(parent).filter(condition)
            keys_df = parent_df.selectExpr(
                f"source_id AS {key}", "true AS fetched"
            ).distinct()
            df = lookup_join(df, keys_df, key)
            where = f"fetched AND has_{key}"
        elif where is None:
            where = NON_CANCELLED_ORDER_FILTER if model is ORDERS else MATCH_ALL_FILTER
        predicate = expr(where) if isinstance(where, str) else where
        return df.withColumn(
            "fetched", expr("source_id IS NOT NULL") & predicate.eqNullSafe(True)
        )

    def counts(self, model: Model, where: Filter = None) -> DataFrame:
        """Count ``unreadable`` rows, ``fetched`` records and invalid fetched records (``faulty``)."""
        return self.marked(model, where).selectExpr(*FETCH_COUNT_EXPRS)

    def candidates(self, model: Model, where: Filter = None) -> DataFrame:
        """Return the valid records that pass the filter, including duplicates."""
        return filter_valid_records(self.marked(model, where)).filter("fetched")

    def batch(self, model: Model, where: Filter = None) -> DataFrame:
        """Deduplicate candidates by id, keeping the last ingested regardless of modification time.

        Costs are joined to order lines first, so the batch stays partitioned by key for the merge.
        """
        df = self.candidates(model, where)
        return latest_per_key(self.with_unit_cost(df) if model is ORDER_LINES else df)

    def upserts(
        self,
        model: Model,
        target_df: DataFrame,
        run_time: datetime,
        where: Filter = None,
    ) -> DataFrame:
        """Return the timestamped batch in the target schema, reusing existing surrogate ids."""
        df = self.batch(model, where).withColumn(
            "synced_at", timestamp_literal(run_time)
        )
        if "id" in target_df.columns:
            new_ids_df = generate_surrogate_ids(
                target_df, self.candidates(model, where)
            )
            df = df.join(
                target_df.select(*new_ids_df.columns).union(new_ids_df), "source_id"
            )
        return df.selectExpr(*target_df.columns)

    def merged(
        self, model: Model, target_df: DataFrame, run_time: datetime
    ) -> DataFrame:
        """Preview the target table after the upsert, with each row's ``action``."""
        return upsert(target_df, self.upserts(model, target_df, run_time))

    def needed_products(self, where: Filter = None) -> DataFrame:
        """Return each distinct ``product_id`` referenced by a valid, fetched order line."""
        lines_df = self.candidates(ORDER_LINES, where)
        return lines_df.filter("has_product_id").select("product_id").distinct()

    def unit_costs(self) -> DataFrame:
        """Return each ``product_id`` with the ``cost`` from its latest valid record."""
        by_product = filter_valid_records(self.decoded(PRODUCTS)).groupBy(
            expr("source_id AS product_id")
        )
        return by_product.agg(expr("max_by(cost, seq) AS cost"))

    def with_unit_cost(self, df: DataFrame) -> DataFrame:
        """Add the product's current unit ``cost`` regardless of row age, defaulting to 0.0."""
        joined_df = lookup_join(df, self.unit_costs(), "product_id")
        return joined_df.withColumn(
            "cost", expr("coalesce(if(has_product_id, cost, NULL), 0D)")
        )


def add_position_by_id(df: DataFrame, limit: int = 0) -> DataFrame:
    """Add a 1-based ``position`` by id, then ``seq``. Keep the first ``limit`` rows (0 for all)."""
    sort_columns = ["source_id", "seq"]
    limited_df = df.orderBy(*sort_columns).limit(limit) if limit else df
    return with_row_number(limited_df, sort_columns, "position")
