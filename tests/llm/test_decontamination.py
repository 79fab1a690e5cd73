"""Tests for benchmark decontamination. The questions and answers are synthetic."""

import math
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.builders import make_df, sorted_rows
from tests.llm.corpus import (
    make_documents,
    make_documents_with_ids,
    collect_ordered_by_id,
    prose,
    with_conflicting_columns,
)
from yardledger.llm import gram_index, queries
from yardledger.llm.arrays import lengths_to_offsets
from yardledger.llm.bm25 import Bm25Index
from yardledger.llm.decontamination import (
    drop_leaks,
    flag_leaks,
    split_question_answer,
    tokenize_words,
)

ITEM_DDL = "item_id bigint, question string, answer string"
ITEMS = [(n, prose(20 + 10 * n, 100 + n), prose(6, 200 + n)) for n in range(12)]


def hidden(leak, seed=0):
    return f"{prose(90 + seed, seed)} {leak} {prose(70, seed + 50)}"


def reference_bm25(entries, entry, query):
    mean_length = sum(map(len, entries)) / len(entries)

    def score_term(term):
        doc_freq = sum(term in doc for doc in entries)
        term_freq = entry.count(term)
        idf = math.log(1 + (len(entries) - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * term_freq
            * 2.2
            / (term_freq + 1.2 * (0.25 + 0.75 * len(entry) / mean_length))
        )

    return sum(map(score_term, set(entry) & set(query))) / sum(
        map(score_term, set(entry))
    )


def ngrams(words, n):
    return set(zip(*(words[shift:] for shift in range(n))))


def reference_has_leak(words, question, answer):
    item_words = question + answer
    parts = [item_words, *(part for part in (question, answer) if len(part) >= 13)]
    starts = range(0, max(len(words) - 32, 1), 32)
    return any(
        ngrams(item_words, 13) & ngrams(window, 13)
        or any(
            2 * len(ngrams(part, 3) & ngrams(window, 3)) >= len(ngrams(part, 3))
            for part in parts
        )
        for window in (
            words[max(i - len(item_words), 0) : i + 64 + len(item_words)]
            for i in starts
        )
    )


@pytest.mark.parametrize(
    ("block_size", "threshold"), [(1, 0.5), (4, 0.3), (4, 1.0), (64, 0.6)]
)
def test_bm25_search_matches_brute_force(block_size, threshold):
    rng = Random(block_size)
    entries = [rng.choices(range(30), k=rng.randint(1, 12)) for _ in range(50)] + [[29]]
    query_terms = [rng.sample(range(30), rng.randint(0, 20)) for _ in range(40)]
    terms = np.array(sum(query_terms, []))
    offsets = lengths_to_offsets(list(map(len, query_terms)))
    matches = Bm25Index(entries, block_size).search(terms, offsets, threshold)
    expected = {
        (query, entry): pytest.approx(score)
        for query in range(len(query_terms))
        for entry in range(len(entries))
        if (score := reference_bm25(entries, entries[entry], query_terms[query]))
        >= threshold - 1e-9
    }
    assert (
        expected
        and {(query, entry): score for query, entry, score in matches} == expected
    )


def test_bm25_scores_selected_entries_without_threshold():
    entries = [[0, 1, 1, 2], [2, 3], [4], [0, 4, 5, 5]]
    query = [1, 5]
    expected = [reference_bm25(entries, entries[n], query) for n in (3, 0, 1)]
    assert Bm25Index(entries).scores(np.array(query), [3, 0, 1]) == pytest.approx(
        expected
    )


@pytest.mark.parametrize("postings_at_once", [10, 1 << 19])
def test_ngram_search_matches_brute_force(monkeypatch, postings_at_once):
    monkeypatch.setattr(gram_index, "_POSTINGS_AT_ONCE", postings_at_once)
    rng = Random(0)
    entries = [rng.choices(range(5), k=rng.randint(2, 12)) for _ in range(30)]
    terms = rng.choices(range(-1, 5), k=300)
    bounds = [(i, i + 5, i // 50 * 50, i // 50 * 50 + 50) for i in range(0, 300, 5)]
    expected = []
    for passage_idx, (start, end, low, high) in enumerate(bounds):
        for entry_idx, entry in enumerate(entries):
            window = terms[max(start - len(entry), low) : min(end + len(entry), high)]
            hits = sum(bigram in ngrams(entry, 2) for bigram in zip(window, window[1:]))
            expected += [(passage_idx, entry_idx)] * (2 * hits >= len(ngrams(entry, 2)))
    index = gram_index.NgramIndex(entries, list(map(len, entries)), 2, 0.5)
    matches = index.search(np.array(terms), gram_index.Passages(*np.array(bounds).T))
    assert expected and sorted(matches) == expected


def test_any_13_gram_from_item_counts_as_leak(spark):
    words = " ".join(ITEMS[11][1:]).split()
    starts = range(len(words) - 12)
    texts = [
        hidden(" ".join(words[i : i + size]), i % 40)
        for size in (13, 12)
        for i in starts
    ]
    clean_df = drop_leaks(make_documents(spark, texts), make_df(spark, ITEM_DDL, ITEMS))
    assert sorted_rows(clean_df, "doc_id") == [
        (n,) for n in range(len(starts), len(texts))
    ]


def test_retrieval_matches_exhaustive_verification(spark):
    rng = Random(1)
    sizes = [(100, 13), (13, 100), (40, 16), (14, 14), (9, 4), (6, 0), (30, 12)]
    items = [
        (n, prose(q, 300 + n), prose(a, 400 + n)) for n, (q, a) in enumerate(sizes)
    ]
    texts = []
    for seed in range(300):
        _, question, answer = rng.choice(items)
        words = rng.choice([question, answer, f"{question} {answer}"]).split()
        words = words[rng.randint(0, len(words) // 2) :]
        step, filler = rng.randint(5, 14), prose(rng.randint(1, 40), seed, "south")
        fragments = (" ".join(words[i : i + step]) for i in range(0, len(words), step))
        texts.append(hidden(f" {filler} ".join(fragments), seed % 40))
    expected = [
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, question, answer in items
        if reference_has_leak(text.split(), question.split(), answer.split())
    ]
    flagged_df = flag_leaks(
        make_documents(spark, texts), make_df(spark, ITEM_DDL, items)
    )
    assert 0 < len(expected) < len(texts)
    assert (
        sorted_rows(flagged_df.selectExpr("doc_id", "explode(leaks.item_id)"))
        == expected
    )


def test_detects_leaks_regardless_of_position_and_case(spark):
    leaks = [f"{question}? {answer}" for _, question, answer in ITEMS] * 3
    texts = [
        hidden(leak.upper().replace(" ", ",\n"), n) for n, leak in enumerate(leaks)
    ]
    flagged_df = flag_leaks(
        make_documents(spark, texts), make_df(spark, ITEM_DDL, ITEMS)
    )
    expected = [[(n % 12, pytest.approx(1), 1, 1, 1)] for n in range(len(texts))]
    assert collect_ordered_by_id(flagged_df, "leaks") == expected


def test_verification_distinguishes_leaks_from_shared_vocabulary(spark):
    _, question, answer = ITEMS[2]
    edited = " ".join(
        "changed" if n % 12 == 5 else word for n, word in enumerate(question.split())
    )
    shuffled = " ".join(sorted(f"{question} {answer}".split()))
    excerpt = " ".join(ITEMS[11][1].split()[40:75])
    texts = map(hidden, (question, f"{edited} {answer}", excerpt, shuffled, answer, ""))
    flagged_df = flag_leaks(
        make_documents(spark, texts), make_df(spark, ITEM_DDL, ITEMS)
    )
    (question_leak,), (edited_leak,), (excerpt_leak,), *clean = collect_ordered_by_id(
        flagged_df, "leaks"
    )
    assert (question_leak.question_overlap, question_leak.answer_overlap) == (1, 0)
    assert 0.7 < edited_leak.question_overlap < edited_leak.answer_overlap == 1
    assert (excerpt_leak.item_id, excerpt_leak.overlap < 0.3) == (11, True)
    assert clean == [[], [], []]


def test_handles_edge_case_rows_and_sharded_index(spark):
    edge_case_items = [
        ITEMS[0],
        (20, None, None),
        (21, "?!", ""),
        (None, "天気はどうですか", None),
    ]
    items_df = make_df(spark, ITEM_DDL, ITEMS + edge_case_items)
    leak = hidden(f"{ITEMS[7][1]} {ITEMS[0][1]}")
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, leak),
        (4, leak),
        (None, "今日の天気はどうですか。"),
    ]
    rows.append((5, f"{prose(400_000, 9, 'south')} {ITEMS[3][1]}"))
    docs = with_conflicting_columns(
        make_documents_with_ids(spark, rows), "leaks", "item_id"
    )
    flagged_df = flag_leaks(docs, items_df, index_bytes=3000).selectExpr(
        "doc_id", "leaks.item_id"
    )
    expected = [
        (None, [None]),
        (1, []),
        (2, []),
        (3, []),
        (4, [0, 7]),
        (4, [0, 7]),
        (5, [3]),
    ]
    assert sorted_rows(flagged_df) == expected
    assert sorted_rows(drop_leaks(docs, items_df), "doc_id", "leaks") == [
        (n, "clash") for n in (1, 2, 3)
    ]
    assert drop_leaks(docs, items_df.limit(0)).count() == len(rows)
    assert drop_leaks(docs, items_df.filter("item_id = 21")).count() == len(rows)
    assert drop_leaks(docs.limit(0), items_df).isEmpty()


def test_scores_are_independent_of_index_shard_count(spark):
    rng, words = Random(0), prose(300, 7).split()
    frequencies = [1 / rank for rank in range(1, len(words) + 1)]
    questions = [
        rng.choices(words, frequencies, k=rng.randint(20, 32)) for _ in range(40)
    ]
    items_df = make_df(
        spark, ITEM_DDL, [(n, " ".join(q), None) for n, q in enumerate(questions)]
    )
    docs = make_documents(spark, [hidden(" ".join(q[:13])) for q in questions])
    unsharded, sharded = (
        sorted_rows(
            flag_leaks(docs, items_df, index_bytes=size).selectExpr(
                "doc_id", "inline(leaks)"
            )
        )
        for size in (100_000, 3000)
    )
    # The excerpts score near the threshold, where term weights determine the outcome.
    assert min(leak[2] for leak in unsharded) < 0.5 < max(leak[2] for leak in unsharded)
    assert [leak[:2] for leak in unsharded] == [(n, n) for n in range(len(questions))]
    assert sharded == [pytest.approx(leak, abs=1e-12) for leak in unsharded]


def test_split_uses_last_sentence_as_answer(spark):
    items_df = make_documents(spark, [None, "Only one.", "Two parts. Why? Because."])
    actual = sorted_rows(items_df.select(*split_question_answer(col("text"))))
    assert actual == [
        (None, None),
        ("Only one.", None),
        ("Two parts. Why?", " Because."),
    ]


def test_full_table_matches_substring_search(spark, large_tables):
    def read_normalized_texts(table):
        rows = queries.read_table(spark, large_tables, table).collect()
        return {row[0]: f" {' '.join(tokenize_words(row.text))} " for row in rows}

    items = read_normalized_texts("benchmark").values()
    expected = [
        (n,)
        for n, text in read_normalized_texts("documents").items()
        if any(i in text for i in items)
    ]
    flagged_df = queries.benchmark_leaks(spark, large_tables).filter("contaminated")
    assert expected and sorted_rows(flagged_df, "doc_id") == sorted(expected)
