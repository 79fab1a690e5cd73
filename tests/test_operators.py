"""Tests comparing each operator with a brute-force reference, using input spread across multiple tasks."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, product

import pytest
from pyspark.sql.functions import desc

from tests.builders import time_at, make_df, sorted_rows
from yardledger.operators import frequent_pairs as pairing
from yardledger.operators.components import connected_components, with_group_id
from yardledger.operators.hierarchy import find_ancestors
from yardledger.operators.joins import lookup_join
from yardledger.operators.medians import exact_medians
from yardledger.operators.next_event import join_next_event
from yardledger.operators.ranking import latest_per_key, with_row_number
from yardledger.operators.running import (
    prior_max,
    prior_min,
    prior_sum,
    with_prior_aggregates,
)
from yardledger.operators.sessions import with_session_start
from yardledger.operators.typos import find_one_edit_matches

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def rng():
    return random.Random(11)


def skewed_key(rng):
    return rng.choice(["hot"] * 12 + ["", None, *"abcxyz"])


def test_lookup_join_matches_null_keys_only_when_enabled(spark):
    df = make_df(spark, "key string, n int", [("a", 1), ("a", 2), (None, 3), ("b", 4)])
    lookup_df = make_df(spark, "key string, value int", [("a", 10), (None, 30)])
    assert dict(sorted_rows(lookup_join(df, lookup_df, "key"), "n", "value"))[3] is None
    matched_df = lookup_join(df, lookup_df, "key", "inner", match_nulls=True)
    assert sorted_rows(matched_df) == [(None, 3, 30), ("a", 1, 10), ("a", 2, 10)]


def test_latest_per_key_treats_null_as_oldest(spark):
    df = make_df(
        spark, "source_id int, seq int", [(1, None), (1, -5), (2, None), (3, 1), (3, 9)]
    )
    assert sorted_rows(latest_per_key(df)) == [(1, -5), (2, None), (3, 9)]


@pytest.mark.parametrize("size", [0, 3, 500])
def test_row_numbers_have_no_gaps(spark, rng, size):
    keys = rng.sample(range(-(10**15), 10**15), size)
    numbered_df = with_row_number(
        make_df(spark, "key bigint", zip(keys)), ["key"], "id", after=2**40
    )
    assert sorted_rows(numbered_df, "id", "key") == list(
        enumerate(sorted(keys), 2**40 + 1)
    )


@pytest.mark.parametrize("by", [["key"], []])
def test_running_aggregates_carry_across_partitions(spark, rng, by):
    rows = [
        (n, skewed_key(rng), rng.choice([None, *range(-50, 50)])) for n in range(400)
    ]
    result = with_prior_aggregates(
        make_df(spark, "n int, key string, value int", rows),
        by,
        [desc("n")],
        total=prior_sum("value"),
        low=prior_min("value"),
        high=prior_max("value"),
    )
    expected = []
    for n, key, value in rows:
        prior_values = [
            v for m, k, v in rows if m > n and v is not None and (k == key or not by)
        ]
        expected.append(
            (
                n,
                key,
                value,
                sum(prior_values),
                min(prior_values, default=None),
                max(prior_values, default=None),
            )
        )
    assert sorted_rows(result) == expected


def test_next_event_uses_inclusive_bounds_and_breaks_ties(spark, rng):
    rows = [(n, skewed_key(rng), time_at(hours=rng.randrange(60))) for n in range(200)]
    events = [(n, skewed_key(rng), time_at(hours=rng.randrange(60))) for n in range(50)]
    tolerance = timedelta(hours=2)
    joined_df = join_next_event(
        make_df(spark, "n int, key string, time timestamp_ntz", rows),
        make_df(spark, "event int, key string, happened timestamp_ntz", events),
        "key",
        "time",
        ["happened", "event"],
        tolerance,
    )
    expected = []
    for n, key, time in rows:
        candidates = [
            (t, e)
            for e, k, t in events
            if k == key is not None and time <= t <= time + tolerance
        ]
        expected.append((n, *min(candidates, default=(None, None))))
    assert sorted_rows(joined_df, "n", "happened", "event") == expected


def test_medians_are_exact(spark, rng):
    groups = {
        n: [rng.randrange(-4, 3 * n) / 2 for _ in range(n)]
        for n in [*range(1, 13), 300]
    }
    df = make_df(
        spark, "key int, value double", [(k, v) for k in groups for v in groups[k]]
    )
    expected = [
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    ]
    assert sorted_rows(exact_medians(df, "key", "value")) == expected


def test_session_continues_at_exact_gap_threshold(spark, rng):
    gap = timedelta(hours=4)
    rows = sorted(
        (
            rng.choice("aab"),
            time_at(hours=rng.randrange(400), microseconds=rng.randrange(2)),
        )
        for _ in range(250)
    )
    expected = []
    for key, time in rows:
        is_same_session = (
            expected and expected[-1][0] == key and time - expected[-1][1] <= gap
        )
        expected.append((key, time, expected[-1][2] if is_same_session else time))
    df = make_df(spark, "key string, time timestamp_ntz", rows)
    assert sorted_rows(with_session_start(df, "key", "time", "time", gap)) == expected


def test_connected_components_of_chains_cycles_and_stars(spark, rng):
    nodes = rng.sample(range(-1000, 1000), 300)
    chain = nodes[:200]
    cycle = nodes[200:230]
    star = nodes[230:299]
    edges = [
        *zip(chain, chain[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
        *product(star[:1], star),
    ]
    edges += [(nodes[299], nodes[299]), *edges[:5]]
    expected = sorted(
        (n, min(component))
        for component in (chain, cycle, star)
        for n in component
        if n != min(component)
    )
    assert (
        sorted_rows(connected_components(make_df(spark, "a bigint, b bigint", edges)))
        == expected
    )


def test_members_without_shared_values_form_singleton_groups(spark):
    members_df = make_df(spark, "member bigint, value string", [(3, "a"), (2, "b")])
    assert sorted_rows(with_group_id(members_df, "member", "value")) == [
        (2, "b", 2),
        (3, "a", 3),
    ]


def test_ancestors_in_deep_chains_and_cycles(spark):
    parents = {n: n - 1 for n in range(1, 20)} | {
        30: 31,
        31: 32,
        32: 30,
        33: 31,
        40: 40,
        50: None,
    }
    expected = []
    for node in parents:
        path = [node]
        while parents[path[-1]] in parents.keys() - path:
            path.append(parents[path[-1]])
        expected += [
            (node, ancestor, distance) for distance, ancestor in enumerate(path)
        ]
    edges_df = make_df(spark, "node int, parent int", parents.items())
    assert sorted_rows(find_ancestors(edges_df)) == sorted(expected)


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pairs_match_brute_force(spark, rng, monkeypatch, min_baskets):
    monkeypatch.setattr(pairing, "ITEMS_PER_BLOCK", 7)
    baskets = [
        rng.sample(range(60), size) for size in [60, 40, 30, 30, *[1, 2, 3, 5] * 15]
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pairs_df = pairing.frequent_pairs(
        make_df(spark, "basket int, item int", basket_items), min_baskets
    )
    assert sorted_rows(pairs_df) == sorted(
        (*pair, n) for pair, n in pair_counts.items() if n >= min_baskets
    )


def test_one_edit_search_matches_brute_force(spark, rng):
    alphabet = "aA😀"
    texts = [
        "".join(letters)
        for size in range(5)
        for letters in product(alphabet, repeat=size)
    ]
    vocabulary = set(rng.sample(texts[1:], 25))
    typos = [text for text in texts if text not in vocabulary]
    expected = defaultdict(set)
    for typo, letter, n_deleted in product(typos, ["", *alphabet], (0, 1)):
        edits = {
            typo[:pos] + letter + typo[pos + n_deleted :]
            for pos in range(len(typo) + 1)
        }
        expected[typo] |= edits & vocabulary
    typos_df = make_df(spark, "text string", zip([*typos, "a" * 50_000]))
    matches_df = find_one_edit_matches(
        typos_df, make_df(spark, "text string", zip(vocabulary))
    )
    assert sorted_rows(matches_df) == sorted(
        (t, len(w), min(w)) for t, w in expected.items() if w
    )
