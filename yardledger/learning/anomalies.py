"""Detect arrivals that are anomalous for their truck, a sign of a cloned or misread RFID tag."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from yardledger.events.names import resolve_orders
from yardledger.operators.joins import lookup_join
from yardledger.runtime import materialize

_ARRIVAL_COLUMNS = ("event_id", "rfid_tag", "arrival_time")
_FEATURES = {
    "hour": "hour(arrival_time) DIV 4",
    "gas_type": "upper(trim(gas_type))",
    "plate": "license_plate",
    "customer": "nullif(partner_id, 0)",
}


def score_arrival_anomalies(
    arrivals: DataFrame, orders: DataFrame, odds: float = 100.0
) -> DataFrame:
    """Compute an anomaly score for each arrival relative to the same truck's other arrivals.

    Each feature's surprisal is ``ln((others + k) / (alike + k))``, where ``others`` counts the
    truck's other arrivals, ``alike`` those with the same value, and ``k`` their distinct values.
    An unseen value therefore scores high for a truck with a long, consistent history, and low for
    a new truck or one whose values vary widely. ``score`` is the sum over all features, and an
    arrival is flagged ``unusual`` when it is at least ``ln(odds)``.
    """
    stack_args = ", ".join(
        f"'{name}', string({expr})" for name, expr in _FEATURES.items()
    )
    arrival_features = materialize(
        resolve_orders(arrivals, orders)
        .selectExpr(
            *_ARRIVAL_COLUMNS,
            f"stack({len(_FEATURES)}, {stack_args}) AS (habit, value)",
        )
        .filter("value IS NOT NULL")
    )
    value_counts = arrival_features.groupBy("rfid_tag", "habit", "value").agg(
        F.expr("count(*) - 1 AS alike")
    )
    feature_stats = value_counts.groupBy("rfid_tag", "habit").agg(
        F.expr("sum(alike + 1) - 1 AS others"), F.expr("count(*) AS all_kinds")
    )
    cardinality = "greatest(all_kinds - int(alike = 0), 1)"
    surprisals = lookup_join(
        value_counts, feature_stats, ["rfid_tag", "habit"], "inner"
    ).selectExpr(
        "rfid_tag",
        "habit",
        "value",
        f"ln((others + {cardinality}) / (alike + {cardinality})) AS surprise",
    )
    return (
        lookup_join(
            arrival_features, surprisals, ["rfid_tag", "habit", "value"], "inner"
        )
        .groupBy(*_ARRIVAL_COLUMNS)
        .agg(
            F.expr("round(sum(surprise), 6) AS score"),
            F.expr(
                "max(if(surprise > 0, struct(surprise, habit), NULL)).habit AS broken_habit"
            ),
        )
        .withColumn("unusual", col("score") >= math.log(odds))
    )
