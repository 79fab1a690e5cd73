"""URL filtering with allow and block rules, using Bloom filter cascades instead of joins.

A rule consists of a host and a path. It matches URLs on that host or any subdomain whose path
starts with the rule's path. Each URL generates a few *candidate keys* (a host suffix followed by a
path prefix) that a matching rule could equal. One cascade, built over all keys in the corpus, tests
exactly whether a key is a rule. A second, built over the rules, tests whether it is a block rule.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    expr,
    from_json,
    left,
    length,
    lit,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
)

from yardledger.llm.arrays import run_starts
from yardledger.llm.bloom_cascade import Cascade, CascadeTooLargeError, build_cascade
from yardledger.llm.columns import clean_utf8, temp_column_name, with_computed
from yardledger.operators.joins import lookup_join
from yardledger.runtime import materialize

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    url: str = "url",
    default: str = "allow",
    max_filter_bytes: int = 128 * 1024**2,
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``rule`` and ``verdict`` without shuffling ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). The longest matching
    rule takes precedence, with ties broken by the longer host. A rule with both verdicts blocks.
    If no rule matches, ``rule`` is NULL and the verdict is ``default``. Rules missing a host or
    verdict are ignored, and a rule without a path matches every path. A URL that is NULL or has no
    ``://`` gets an empty host and path, and long URLs are handled like any other. All page rows
    are preserved, including duplicates. If ``rules`` is empty every page gets the default, and if
    ``pages`` is empty so is the result.

    ``pages`` is read twice and must return the same URLs both times. If a cascade would exceed
    ``max_filter_bytes``, this falls back to a join with the same result.
    """
    unique_rules = materialize(_deduplicate_rules(rules))
    # Safe to collect: even large rule sets have few distinct (label count, path length) shapes.
    shapes = unique_rules.select("labels", "path_length").distinct().collect()
    keys_col = temp_column_name()
    parsed = pages.withColumns(
        {
            "host": _lower(regexp_extract(clean_utf8(url), _URL_PATTERN, 1)),
            "path": regexp_extract(clean_utf8(url), _URL_PATTERN, 2),
        }
    ).withColumn(keys_col, _candidate_keys(shapes))
    universe = parsed.select(explode(keys_col).alias("key"))
    try:
        rule_cascade = build_cascade(
            unique_rules, universe, pages.count() * len(shapes), max_filter_bytes
        )
        block_cascade = build_cascade(
            unique_rules.filter("blocks"),
            unique_rules,
            unique_rules.count(),
            max_filter_bytes,
        )
        classified = _apply_rules_by_cascades(
            parsed, keys_col, rule_cascade, block_cascade
        )
    except CascadeTooLargeError:
        classified = _apply_rules_by_join(parsed, keys_col, unique_rules)
    return classified.withColumn("verdict", coalesce("verdict", lit(default))).drop(
        keys_col
    )


def _lower(text: Column) -> Column:
    return translate(text, _UPPER, _UPPER.lower())


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Return one row per valid rule with ``key``, ``labels``, ``path_length`` and ``blocks``."""
    cleaned = rules.select(
        _lower(clean_utf8("host")).alias("host"),
        clean_utf8("path").alias("path"),
        "verdict",
    ).filter("host != '' AND verdict IN ('allow', 'block')")
    # Drop hosts and paths that no URL can have, as their keys could collide with other rules.
    valid_rules = cleaned.filter(
        "NOT contains(host, '/') AND left(path, 1) IN ('', '/')"
    )
    return valid_rules.groupBy(
        concat("host", "path").alias("key"),
        size(split("host", r"\.")).alias("labels"),
        length("path").alias("path_length"),
    ).agg(bool_or(col("verdict") == "block").alias("blocks"))


def _candidate_keys(shapes: list[tuple[int, int]]) -> Column:
    """Build a URL's candidate key for each rule shape, highest precedence first."""
    shape_array = from_json(lit(json.dumps(sorted(shapes))), "array<array<int>>")

    def build_ranked_key(shape: Column) -> Column:
        suffix = call_function("substring_index", col("host"), lit("."), -shape[0])
        key = concat(suffix, left("path", shape[1]))
        return struct(length(key), length(suffix), key.alias("key"))

    return array_distinct(
        sort_array(transform(shape_array, build_ranked_key), asc=False)["key"]
    )


def _apply_rules_by_cascades(
    pages: DataFrame, keys_col: str, rule_cascade: Cascade, block_cascade: Cascade
) -> DataFrame:
    def match_rules(candidates: pa.Array) -> list:
        encoded = candidates.flatten().dictionary_encode()
        matches = np.flatnonzero(
            rule_cascade.contains(encoded.dictionary)[encoded.indices.to_numpy()]
        )
        rows = candidates.value_parent_indices().to_numpy()[matches]
        best_matches = np.full(len(candidates), -1)
        best_matches[rows[run_starts(rows)]] = matches[run_starts(rows)]
        rule_indices = encoded.indices.take(
            pa.array(best_matches, mask=best_matches < 0)
        )
        verdicts = np.where(
            block_cascade.contains(encoded.dictionary), "block", "allow"
        )
        return [
            encoded.dictionary.take(rule_indices),
            pa.array(verdicts).take(rule_indices),
        ]

    return with_computed(
        pages, col(keys_col), "rule string, verdict string", lambda: match_rules
    )


def _apply_rules_by_join(
    pages: DataFrame, keys_col: str, rules: DataFrame
) -> DataFrame:
    candidates = (
        pages.select(keys_col)
        .distinct()
        .select(keys_col, posexplode(keys_col).alias("rank", "key"))
    )
    matches = lookup_join(candidates, rules, "key", "inner")
    best_matches = matches.groupBy(keys_col).agg(
        expr("min_by(key, rank) AS rule"),
        expr("if(min_by(blocks, rank), 'block', 'allow') AS verdict"),
    )
    return lookup_join(pages.drop("rule", "verdict"), best_matches, keys_col)
