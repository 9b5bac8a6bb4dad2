"""Convert raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
corpus tables. All stages except the last preserve their input columns.

Null text is treated as empty: it is not toxic, is deduplicated to one document, and is packed as
a single end token. Deduplication keeps one row, breaking ties by smallest id. Rows with a null id
may be dropped as toxic or as exact duplicates, but later stages leave them unchanged. Extra columns
of any name pass through, text is never truncated, and empty input produces an empty result.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.llm import exact_dedup, jaccard_join, queries, substring_dedup, toxicity
from staylake.llm.runtime import workspace
from staylake.session import build_session
from staylake.sources.scratch import checkpointed


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return toxicity.drop_toxic(docs, queries.train_corpus_toxicity_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose text is identical apart from whitespace."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard threshold 0.8, five-word shingles)."""
    return jaccard_join.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document and recompute ``n_chars``."""
    deduplicated = substring_dedup.remove_repeats_and_drop_empty(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into sequences of 2,048 tokens."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, writing intermediate results to shared storage as Parquet."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    with workspace(spark, "corpus") as scratch:
        for _, stage in STAGES:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return checkpointed(docs)


def main() -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="folder of documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the packed pieces, as Parquet")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.corpus).write.parquet(options.output)


if __name__ == "__main__":
    main()
