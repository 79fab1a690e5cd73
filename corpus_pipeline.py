"""Five-stage pipeline that cleans raw documents and encodes them as token ids.

Each stage consumes the previous stage's output. Results are checkpointed as Parquet in the shared
directory and read back, so losing an executor never recomputes an earlier stage.

Every stage processes texts of any length without truncation, drops input columns outside the
document schema regardless of their names, and returns an empty result for empty input. NULLs
outside ``text`` and duplicate rows pass through unless the stage documents otherwise.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, length

from yardledger.llm import decontamination, language, simhash
from yardledger.llm.pii import detection
from yardledger.llm.queries import read_benchmark_items, read_table, with_token_digests
from yardledger.runtime import build_session, scratch_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in one of the corpus's languages and set ``lang`` to the detected language.

    The model is trained on all labelled rows. Texts that are NULL, contain no letters or are
    mostly in other scripts are dropped. If no row is labelled, all rows are dropped.
    """
    return language.filter_by_language_score(docs, language.fit(docs)).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group.

    Identical rows are deduplicated too, and all texts without words form a single group.
    """
    return simhash.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by a benchmark item. NULL and empty texts are kept."""
    benchmark_df = read_benchmark_items(spark, sf_dir)
    return decontamination.drop_leaks(docs.select(*DOCUMENT_COLUMNS), benchmark_df)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and secrets in every row and recompute ``n_chars``. NULL texts stay NULL."""
    redacted_df = detection.redact(
        docs.select(*DOCUMENT_COLUMNS), detection.default_classifier()
    )
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and checksums. NULL and empty texts yield no tokens.

    ``round_trip`` indicates whether decoding the ids reproduces the original text.
    """
    encoded_df = with_token_digests(docs.select(*DOCUMENT_COLUMNS))
    checksum_matches = expr("decoded_sha256 = sha2(coalesce(text, ''), 256)")
    return encoded_df.withColumn("round_trip", checksum_matches).drop("text")


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii_redaction", redact_personal_data),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint_dir = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.parquet(f"{checkpoint_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into clean token ids."
    )
    parser.add_argument(
        "corpus", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
