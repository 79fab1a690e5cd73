"""Fixtures shared by the corpus operator tests."""

import base64
import os
from pathlib import Path

import pytest
import tiktoken

from yardledger.llm import bpe, queries


def tiktoken_encoding(file_name: str) -> tiktoken.Encoding:
    lines = Path(os.environ["TOKENIZER_DIR"], file_name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        file_name, pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="session")
def vocabulary():
    return queries.load_default_vocabulary()


@pytest.fixture(scope="session")
def true_ids():
    """Return an independent reference encoder (tiktoken) for the default vocabulary."""
    encoding = tiktoken_encoding(queries.RANK_FILE)
    return lambda text: encoding.encode_ordinary(text or "")
