"""Fuzzy matching at an edit distance of exactly one, using only equi-joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, length

from yardledger.operators.joins import lookup_join


def find_one_edit_matches(typos: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each matched ``typo`` with its ``match_count`` and smallest match, ``first_match``.

    Each input is a single column of distinct strings, and no typo may appear in the vocabulary. A
    string's *deletion signatures* are its variants with one character deleted, plus the original
    (position 0). Words are pre-aggregated by signature to avoid generating every candidate pair.
    Each typo is then looked up by:

    * its own signatures, to detect a substitution;
    * its full text at every position, to detect a deletion;
    * each of its deletion variants at position 0, to detect an insertion.
    """
    typos = typos.toDF("text")
    vocabulary = vocabulary.toDF("text")
    # Total signature size is quadratic in string length, so prune lengths that cannot match first.
    lengths = vocabulary.selectExpr(
        "explode(sequence(length(text) - 1, length(text) + 1)) AS size"
    )
    candidates = lookup_join(
        typos.withColumn("size", length("text")),
        lengths.distinct(),
        "size",
        "left_semi",
    )
    typo_signatures = _deletion_signatures(candidates).filter("position > 0")
    probes = (
        typo_signatures.selectExpr(
            "text AS typo", "position", "rest", "false AS once_per_run"
        )
        .union(
            typo_signatures.filter("ends_run").selectExpr("text", "0", "rest", "false")
        )
        .union(
            candidates.selectExpr(
                "text", "explode(sequence(1, size + 1))", "text", "true"
            )
        )
    )
    signature_counts = (
        _deletion_signatures(vocabulary)
        .groupBy("position", "rest", "ends_run")
        .agg(expr("count(*) AS words"), expr("min(text) AS word"))
    )
    return (
        lookup_join(probes, signature_counts, ["position", "rest"], "inner")
        .filter("ends_run OR NOT once_per_run")
        .groupBy("typo")
        .agg(expr("sum(words) AS match_count"), expr("min(word) AS first_match"))
    )


def _deletion_signatures(df: DataFrame) -> DataFrame:
    """Generate the deletion signatures of each ``text``.

    Deleting any character in a run of repeated characters gives the same ``rest``. ``ends_run``
    flags the last position in the run so that these can be deduplicated.
    """
    return df.selectExpr(
        "text", "explode(sequence(0, length(text))) AS position"
    ).selectExpr(
        "*",
        "left(text, position - 1) || substr(text, position + 1) AS rest",
        "substr(text, position, 1) != substr(text, position + 1, 1) AS ends_run",
    )
