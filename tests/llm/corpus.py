"""Small synthetic test corpora and reference implementations of the operators."""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterable, Sequence
from functools import cache
from random import Random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staylake.llm.queries import resolve_tokenizer_path
from tests.builders import frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "It's  9 o'clock,\n\n  ÄÖ İstanbul ΟΔΟΣ é 很好 😀 　end ~ a~b \x00 ▁",
    " <|endoftext|> leading and trailing \n",
    "ab" * 3000,
]

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = [
    "row",
    "digest",
    "serial",
    "score",
    "spans",
    "node",
    "size",
    "locator",
    "a.b",
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ID."""
    return make_documents_df(spark, enumerate(texts))


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (ID, text) pairs, with extra columns to catch name collisions."""
    docs = frame(spark, "doc_id bigint, text string", rows).coalesce(3)
    return docs.select("*", *(F.lit("extra").alias(name) for name in CLASHING_COLUMNS))


def random_words(rng: Random, num_words: int) -> list[str]:
    lengths = (rng.randint(3, 8) for _ in range(num_words))
    return [
        "".join(rng.choices(string.ascii_lowercase, k=length)) for length in lengths
    ]


def random_text(rng: Random, num_words: int) -> str:
    return " ".join(random_words(rng, num_words))


def edited(rng: Random, text: str, num_edits: int) -> str:
    """Return ``text`` with random word substitutions, insertions and deletions."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return " ".join(words)


def shingle_set(text: str | None, shingle_size: int) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    return {tuple(words[start : start + shingle_size]) for start in starts}


def label_connected_components(
    num_nodes: int, edges: Sequence[tuple[int, int]]
) -> list[int]:
    labels = list(range(num_nodes))
    previous_labels = None
    while labels != previous_labels:
        previous_labels = list(labels)
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def reference_token_ids(name: str, text: str | None) -> list[int]:
    """Encode the full text directly with the tokenizers library and append the EOS token ID."""
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, 0]


def checksum(token_ids: Sequence[int]) -> int:
    return zlib.crc32(np.array(token_ids, "<u4"))


@cache
def _tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer
