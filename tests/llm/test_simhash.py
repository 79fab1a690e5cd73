"""Tests for SimHash near-duplicate grouping, validated against an all-pairs comparison."""

import re
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.builders import make_df, sorted_rows
from tests.llm.corpus import (
    make_documents,
    make_documents_with_ids,
    collect_ordered_by_id,
    prose,
    with_conflicting_columns,
)
from yardledger.llm import queries, simhash
from yardledger.llm.simhash import SimHash
from yardledger.runtime import session_settings


def true_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_fingerprints_match_reference_for_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "a b c",
        "A  b\x0bc\rd e",
        "É\xa0é\x1cx y",
        "la " * 9,
    ]
    texts.append(prose(400_000))
    fingerprints = collect_ordered_by_id(
        simhash.with_fingerprints(make_documents(spark, texts)), "fingerprint"
    )
    assert [value % 2**64 for value in fingerprints] == list(
        map(true_fingerprint, texts)
    )


@pytest.mark.parametrize(
    "method",
    [
        SimHash(),
        SimHash(routed_bits=64),
        SimHash(crowd=20),
        SimHash(4, 3, 1),
        SimHash(4, 1, 9, 5),
    ],
    ids=str,
)
def test_hamming_edges_yield_same_components_as_all_pairs(spark, method):
    radius = method.max_distance
    rng, values = Random(radius), {0, 2**64 - 1}
    for _ in range(400):
        bits = rng.sample([*range(0, 64, 5), 63], rng.randint(1, radius + 2))
        values.add(rng.choice(sorted(values)) ^ sum(1 << bit for bit in bits))
        values.add(
            rng.choice(sorted(values)) ^ (1 << radius + 1) - 1 << rng.randrange(58)
        )
    signed_values = np.array(list(values), np.uint64).view(np.int64)
    fingerprints_df = make_df(spark, "fingerprint bigint", zip(signed_values.tolist()))
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}
    ):
        edge_rows = simhash.find_hamming_edges(fingerprints_df, method).collect()
    edges = [(high % 2**64, low % 2**64) for high, low in edge_rows]
    reference_edges = {
        (a, b)
        for a in values
        for b in values
        if a > b and (a ^ b).bit_count() <= radius
    }
    assert len(set(edges)) == len(edges) and set(edges) <= reference_edges
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, reference_edges)


def test_edge_case_rows_are_grouped_and_deduplicated(spark):
    text, other_text = prose(3000), prose(50, 1)
    rows = [(5, text), (5, text), (7, f"{text} more"), (None, text), (5, other_text)]
    rows += [(1, None), (2, ""), (None, "no id here"), (None, "no id here")]
    docs_df = with_conflicting_columns(
        make_documents_with_ids(spark, rows),
        "fingerprint",
        "component_id",
        "member",
        "root",
    )
    groups = sorted_rows(
        simhash.find_near_duplicate_groups(docs_df), "doc_id", "component_id"
    )
    assert groups == [
        *[(None, None)] * 2,
        (None, 5),
        (1, 1),
        (2, 1),
        *[(5, 5)] * 3,
        (7, 5),
    ]
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(None, "no id here"), (1, None), *sorted([(5, text), (5, other_text)])]
    assert sorted_rows(deduplicated_df, "doc_id", "text") == expected
    assert simhash.find_near_duplicate_groups(docs_df.limit(0)).isEmpty()


def test_full_table_groups_match_reference(spark, small_tables):
    docs = sorted_rows(
        queries.read_table(spark, small_tables, "documents"), "doc_id", "text"
    )
    fingerprints = {doc_id: true_fingerprint(text) for doc_id, text in docs}
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    component_ids = reference_connected_components(fingerprints, edges)
    expected = [
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert sorted_rows(queries.near_duplicate_groups(spark, small_tables)) == expected
    assert len(set(component_ids.values())) < len(docs)
