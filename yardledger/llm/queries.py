"""Queries that run each operator with production settings on a full table in a corpus directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from yardledger.llm import (
    bpe,
    chunk_dedup,
    decontamination,
    language,
    main_text,
    neighbours,
    packing,
    simhash,
    url_filter,
)
from yardledger.llm.pii import detection
from yardledger.llm.pii.spans import BASE_KINDS
from yardledger.runtime import scratch_path, create_small_dataframe

RANK_FILE = "byte_bpe_50k.tiktoken"

URL_RULES = (
    {"verdict": "block", "host": "net", "path": "/"},
    {"verdict": "allow", "host": "example.net", "path": "/en/"},
    {"verdict": "block", "host": "example.com", "path": "/de/"},
    {"verdict": "allow", "host": "org", "path": "/fr/"},
)

# DuckDB SQL equivalent of ``url_verdicts``, used as an independent check.
URL_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT p.page_id, p.host, p.path, best.rule, coalesce(best.verdict, 'allow') AS verdict
FROM parsed p
LEFT JOIN LATERAL (
    SELECT r.host || r.path AS rule, r.verdict
    FROM rules r
    WHERE ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
    ORDER BY length(r.host || r.path) DESC
    LIMIT 1
) best ON true
"""


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a table from the Parquet file or directory ``<corpus_dir>/<table_name>.parquet``."""
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def load_default_vocabulary(vocab_dir: str | None = None) -> bpe.Vocabulary:
    """Load the queries' vocabulary from ``vocab_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.read(
        os.path.join(vocab_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def read_benchmark_items(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the benchmark items and split each into a question and an answer."""
    items = read_table(spark, corpus_dir, "benchmark")
    return items.select("item_id", *decontamination.split_question_answer(col("text")))


def with_token_digests(docs: DataFrame) -> DataFrame:
    """Add token ids, a token count, and checksums of the ids and the decoded text."""
    digests = {
        "n_tokens": size("token_ids").cast("bigint"),
        "ids_sha256": sha2("packed_ids", 256),
        "decoded_sha256": sha2("decoded", 256),
    }
    encoded_df = bpe.round_trip(docs, load_default_vocabulary())
    return encoded_df.withColumns(digests).drop("packed_ids", "decoded")


def deduplicated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate passages within and across documents, keeping the first occurrence.

    ``shared_chars`` and ``removed_chars`` measure cross-document duplicates. ``self_removed_chars``
    counts additional characters removed by within-document deduplication. ``removed_spans`` lists
    all removals.
    """
    docs = read_table(spark, sf_dir, "documents")
    return chunk_dedup.remove_repeated_passages(docs, within_texts=True).selectExpr(
        "doc_id",
        "kept_text AS text",
        "shared_chars - self_shared_chars AS shared_chars",
        "removed_chars - self_removed_chars AS removed_chars",
        "removed_spans",
        "self_removed_chars",
    )


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    docs = read_table(spark, sf_dir, "documents")
    return with_token_digests(docs).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text using weights learned from pages with article markup."""
    pages = read_table(spark, sf_dir, "pages")
    articles = main_text.extract(pages, main_text.fit_weights(pages))
    return articles.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    is_held_out = expr("crc32(CAST(doc_id AS string)) % 4 <=> 2")
    docs = read_table(spark, sf_dir, "documents").withColumn("held_out", is_held_out)
    predictions = language.detect_languages(
        docs, language.fit(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "lang_spans")


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's host, path, most specific matching rule, and allow/block verdict."""
    rules = create_small_dataframe(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    verdicts = url_filter.apply_url_rules(read_table(spark, sf_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a benchmark contamination flag and the supporting matches for each document."""
    docs = read_table(spark, sf_dir, "documents")
    flagged_df = decontamination.flag_leaks(docs, read_benchmark_items(spark, sf_dir))
    return flagged_df.selectExpr("doc_id", "size(leaks) > 0 AS contaminated", "leaks")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings.filter("vec_id % 100 = 0"), embeddings
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, write them to shared storage and read them back.

    Each run writes its ``.npz`` shards and manifest to a new ``packed-sequences-*`` directory.
    """
    packed_df = packing.pack(
        read_table(spark, sf_dir, "documents"), load_default_vocabulary()
    )
    output_dir = scratch_path(spark, "packed-sequences")
    packing.write_matrices(packed_df, output_dir)
    return packing.read_matrices(spark, output_dir)


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a checksum of the base spans."""
    docs = read_table(spark, sf_dir, "documents")
    count_cols = (
        expr(
            f"bigint(size(filter(base_spans, span -> span.kind = '{kind}'))) AS n_{kind}"
        )
        for kind in BASE_KINDS
    )
    return detection.detect_pii(docs, detection.default_classifier()).select(
        "doc_id",
        *count_cols,
        sha2(_format_spans("base_spans"), 256).alias("base_sha256"),
        _format_spans("pii_spans").alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _format_spans(spans: str) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted, ",")
