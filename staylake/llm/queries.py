"""Named queries that run each operator with production settings on a folder of corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.llm import (
    embedding_dedup,
    exact_dedup,
    jaccard_join,
    licenses,
    packing,
    sentence_pieces,
    substring_dedup,
    token_archive,
    toxicity,
    url_filter,
)
from staylake.sources.literals import text_frame
from staylake.sources.scratch import checkpointed, temporary_folder

SEQUENCE_TOKENS = 2048
URL_RULES = [
    ("net", "/", url_filter.BLOCK),
    ("example.net", "/en/", url_filter.ALLOW),
    ("example.com", "/de/", url_filter.BLOCK),
    ("org", "/fr/", url_filter.ALLOW),
]


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` Parquet table."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return a predicate selecting the 20% of document ids held out from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train_corpus_toxicity_model(
    spark: SparkSession, folder: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on the corpus labels, excluding the holdout set."""
    labels = read_corpus_table(spark, folder, "labels").filter(~is_held_out())
    return toxicity.fit_toxicity(read_corpus_table(spark, folder, "documents"), labels)


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return each document chunk's sequence id and offset, with a checksum of its token ids."""
    chunks = packing.tokenize_and_chunk(
        docs, resolve_tokenizer_path("word_bpe_49k.json"), SEQUENCE_TOKENS
    )
    return packing.pack(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    docs = read_corpus_table(spark, folder, "documents")
    predicted = (
        (F.col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    scored = toxicity.score_toxicity(docs, train_corpus_toxicity_model(spark, folder))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove paragraphs and passages that already appear in an earlier document."""
    docs = read_corpus_table(spark, folder, "documents")
    return substring_dedup.remove_repeats(docs.select("doc_id", "text"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that are identical apart from whitespace and flag the one to keep."""
    return exact_dedup.exact_duplicates(read_corpus_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on four-word shingles."""
    docs = read_corpus_table(spark, folder, "documents")
    return jaccard_join.jaccard_components(docs, shingle_words=4, threshold=0.85)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return one row per chunk."""
    return build_packing_plan(read_corpus_table(spark, folder, "documents"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's links, component and keep flag at a cosine threshold of 0.95."""
    return embedding_dedup.embedding_duplicates(
        read_corpus_table(spark, folder, "embeddings")
    )


def archived_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write a token archive and read back each document's location, length and checksum."""
    docs = read_corpus_table(spark, folder, "documents")
    with temporary_folder(spark, "token-archive") as archive_dir:
        token_archive.write_archive(
            docs, archive_dir, resolve_tokenizer_path("byte_bpe_50k.json")
        )
        tokens = token_archive.read_archive(spark, archive_dir)
        return checkpointed(tokens.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses named or quoted in each document."""
    return licenses.scan_licenses(read_corpus_table(spark, folder, "documents"))


def best_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's three best SentencePiece segmentations and decode them back."""
    docs = read_corpus_table(spark, folder, "documents")
    return sentence_pieces.encode_n_best(
        docs, resolve_tokenizer_path("piece_bpe_32k.model")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its own URL and its aliases' URLs."""
    rules = text_frame(spark, ["host", "path", "verdict"], URL_RULES)
    return url_filter.filter_urls(read_corpus_table(spark, folder, "pages"), rules)
