"""Toxicity scoring with a subsequence-kernel support vector machine (SVM).

Training uses multiple-instance learning, with sentences as bags of words (Andrews et al., NIPS
2002): a clean sentence has no toxic words, and a toxic sentence has a *witness*, the word most
likely to be toxic. Sentences inherit their document's label, but a toxic label applies only to
those whose witness has enough evidence. Hard negatives (misclassified clean words) are mined from
the whole sample and added to the training set.

A text's score is a logistic function of three features: its highest word margin, a soft count of
its toxic words, and its total word count.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylake.llm.arrays import sizes_to_offsets, offsets_to_parent_indices
from staylake.llm.memo import WordCache, WordResults, get_worker_instance
from staylake.llm.runtime import Batches, map_batches, prepare_workers, workspace
from staylake.llm.string_kernel import SubsequenceKernel, WordSvm
from staylake.llm.texts import ByteSet, Words, iter_text_slices
from staylake.operators.frames import repartition_across_cores
from staylake.operators.joins import broadcast_if_few, skew_join

TOXICITY_THRESHOLD = 0.5

_SENTENCE_END = r"[.!?]\s|\n"
_FINAL_PUNCTUATION = ByteSet(b".,;:!?")
_NOT_ALPHANUMERIC = re.compile(r"[\W_]+")
# Longer words are scored in overlapping chunks of this length.
_MAX_WORD_LENGTH = 32
_STEM_LENGTHS = range(3, 9)
# Assumed odds ratio of appearing in a toxic text, for a toxic word versus an ordinary word.
_TOXIC_WORD_ODDS = 40
# Initial logistic weights and regularization target: intercept, max margin, soft count, word count.
_PRIOR_WEIGHTS = np.array([1.0, 1.0, 2.5, -0.5])


@dataclass(frozen=True)
class TrainingConfig:
    """Training limits and hyperparameters.

    At most ``max_examples`` labelled rows are used, a third of them toxic. The SVM trains on at
    most ``max_words`` positive words, and each of its ``passes`` adds up to as many clean words.
    """

    max_examples: int = 9000
    max_words: int = 3000
    landmarks: int = 768
    passes: int = 3
    cost: float = 4.0
    kernel: SubsequenceKernel = SubsequenceKernel()


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A word-level SVM and the logistic weights that convert its margins into a text score."""

    svm: WordSvm
    weights: np.ndarray = field(default_factory=_PRIOR_WEIGHTS.copy)

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return _sigmoid(self.signals(texts) @ self.weights)

    def signals(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the logistic regression features, one row per text."""
        data, starts, ends, offsets = _find_word_spans(texts)
        cache = get_worker_instance(_build_margin_cache, self.svm)
        margins = cache.scores(cache.entries(data, starts, ends))
        word_indices = np.flatnonzero(margins > -1)
        text_indices = offsets_to_parent_indices(offsets)[word_indices]
        margins = margins[word_indices]
        max_margins = np.full(len(texts), -1.0)
        np.maximum.at(max_margins, text_indices, np.minimum(margins, 1))
        soft_counts = np.bincount(
            text_indices, np.clip(margins + 0.5, 0, 1), len(texts)
        )
        log_counts = np.log(soft_counts + 0.25), np.log(np.diff(offsets) + 25)
        return np.column_stack([np.ones(len(texts)), max_margins, *log_counts])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the ``text`` of sentences or documents whose ``doc_id`` has a ``toxic`` label.

    Null texts, ids and labels are ignored. An id with conflicting labels is treated as toxic.
    Duplicates count once. If either class is missing, the model classifies nothing as toxic.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    with workspace(docs.sparkSession, "toxicity") as scratch:
        labels = scratch.store(labels)
        examples = scratch.store(_sample_examples(docs, labels, config.max_examples))
        # The per-word false positive rate can only be estimated on held-out clean texts.
        is_holdout = ~F.col("toxic") & (F.pmod(F.hash("doc_id"), 3) == 0)
        word_counts = scratch.store(_count_words(examples.filter(~is_holdout)))
        toxic_count, clean_count, vocab_size = word_counts.agg(
            F.sum("in_toxic"), F.sum("in_clean"), F.count("*")
        ).first()
        if not toxic_count or not clean_count:
            return ToxicityModel(WordSvm.fit(config.kernel, [], np.zeros(0), []))
        candidates = _find_toxic_candidates(word_counts, toxic_count / clean_count)
        positive_words = _select_positive_words(
            examples, candidates, convincing=math.log(vocab_size)
        )
        svm = _train_svm(positive_words, word_counts, config)
        toxic_fraction = labels.agg(F.avg(F.col("toxic").cast("int"))).first()[0]
        calibration_examples = examples.filter(F.col("toxic") | is_holdout)
        return ToxicityModel(
            svm, _calibrate(calibration_examples, ToxicityModel(svm), toxic_fraction)
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, the toxicity of each row's full ``text`` from 0 to 1.

    Null text scores the same as empty text, near 0. The score is deterministic and depends only on
    the text. Empty input produces an empty result.
    """
    return docs.withColumn("score", _score_column(docs, model))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that score below ``TOXICITY_THRESHOLD``, with their columns unchanged."""
    return docs.filter(_score_column(docs, model) < TOXICITY_THRESHOLD)


def _score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_texts(texts: pa.Array) -> pa.Array:
        slices = iter_text_slices([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [[], *(broadcast_model.value.scores(chunk) for _, chunk in slices)]
            )
        )

    return F.arrow_udf(score_texts, "double")(docs["text"])


def _sample_examples(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` labelled texts, removing near-duplicates by MinHash."""
    shuffled = labels.orderBy(F.xxhash64("doc_id"))
    sampled = shuffled.filter("toxic").limit(size // 3)
    sampled = sampled.union(shuffled.filter("NOT toxic").limit(size - size // 3))
    examples = (
        docs.select("doc_id", "text")
        .dropna()
        .join(broadcast_if_few(sampled, size), "doc_id")
    )
    examples = examples.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    long_sentences = F.filter(
        F.split("text", _SENTENCE_END), lambda sentence: F.length(sentence) > 60
    )
    minhash = F.array_min(
        F.transform(long_sentences, lambda sentence: F.xxhash64(sentence))
    )
    by_minhash = examples.groupBy("toxic", F.coalesce(minhash, F.xxhash64("text")))
    deduplicated = by_minhash.agg(F.min(F.struct("doc_id", "text")).alias("first"))
    return repartition_across_cores(deduplicated.select("toxic", "first.*"), "doc_id")


def _explode_words(text: Column) -> Column:
    normalized = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\s]", "")
    return F.explode(
        F.array_except(F.split(normalized, r"\s"), F.array(F.lit("")))
    ).alias("word")


def _count_words(examples: DataFrame) -> DataFrame:
    """Count the toxic and clean examples that contain each word."""
    words = examples.select("toxic", _explode_words(F.col("text"))).filter(
        F.length("word") <= _MAX_WORD_LENGTH
    )
    word_counts = words.groupBy("word").agg(
        F.count_if("toxic").alias("in_toxic"),
        F.count_if(~F.col("toxic")).alias("in_clean"),
    )
    return repartition_across_cores(word_counts, "word")


def _find_toxic_candidates(word_counts: DataFrame, base_odds: float) -> DataFrame:
    """Return words associated with toxic texts, with their log-likelihood ratio as ``evidence``.

    A rare word can inherit the evidence of its stem, pooled over all longer words with that stem.
    """
    clean_llr = math.log((1 + base_odds) / (1 + base_odds * _TOXIC_WORD_ODDS))
    toxic_llr = math.log(_TOXIC_WORD_ODDS) + clean_llr
    words = word_counts.select(
        "word",
        (F.col("in_toxic") * toxic_llr + F.col("in_clean") * clean_llr).alias("own"),
    )
    stems = [
        F.when(F.length("word") > n, F.substring("word", 1, n)) for n in _STEM_LENGTHS
    ]
    stemmed = words.withColumn(
        "stem", F.explode_outer(F.array_compact(F.array(*stems)))
    )
    stem_evidence = (
        stemmed.dropna().groupBy("stem").agg(F.round(F.sum("own"), 6).alias("pooled"))
    )
    candidates = skew_join(
        stemmed.filter("own > 0"), stem_evidence.filter("pooled > 0"), ["stem"], "left"
    )
    return candidates.groupBy("word").agg(
        F.max(F.greatest("own", "pooled")).alias("evidence")
    )


def _select_positive_words(
    examples: DataFrame, candidates: DataFrame, convincing: float
) -> DataFrame:
    """Return each witness ``word`` with its ``count`` of toxic sentences.

    A witness needs evidence of at least ``convincing``, but each toxic example keeps its strongest.
    """
    sentences = examples.filter("toxic").select(
        "doc_id", F.posexplode(F.split("text", _SENTENCE_END)).alias("sentence", "text")
    )
    words = sentences.select("doc_id", "sentence", _explode_words(F.col("text")))
    sentence_candidates = skew_join(words, candidates, ["word"]).repartition("doc_id")
    top_candidate = F.max(F.struct("evidence", "word")).alias("best")
    witnesses = (
        sentence_candidates.groupBy("doc_id", "sentence")
        .agg(top_candidate)
        .select("doc_id", "best.*")
    )
    threshold = F.least(
        F.max("evidence").over(Window.partitionBy("doc_id")), F.lit(convincing)
    )
    return (
        witnesses.withColumn("bar", threshold)
        .filter("evidence >= bar")
        .groupBy("word")
        .count()
    )


def _train_svm(
    positive_words: DataFrame, word_counts: DataFrame, config: TrainingConfig
) -> WordSvm:
    def collect_top_words(words: DataFrame, order_by: str) -> dict[str, int]:
        ranked = words.orderBy(F.desc(order_by), F.xxhash64("word")).limit(
            config.max_words
        )
        return {row["word"]: row["count"] for row in ranked.collect()}

    clean_words = word_counts.filter("in_clean > 0").selectExpr(
        "word", "in_clean AS count"
    )
    positives = collect_top_words(positive_words, "count")
    negatives = collect_top_words(clean_words, "count")
    svm = _fit_word_svm(positives, negatives, config)
    for _ in range(config.passes - 1):
        negatives = (
            collect_top_words(
                _with_margins(clean_words, svm).filter("margin > -1"), "margin"
            )
            | negatives
        )
        svm = _fit_word_svm(positives, negatives, config, svm)
    return svm


def _fit_word_svm(
    positives: dict[str, int],
    negatives: dict[str, int],
    config: TrainingConfig,
    previous_svm: WordSvm | None = None,
) -> WordSvm:
    """Fit an SVM with landmarks split between the most frequent positives and hardest negatives."""
    landmarks_per_class = config.landmarks // 2
    top_positives, hard_negatives = list(positives)[:landmarks_per_class], list(
        negatives
    )
    if previous_svm:
        hard_negatives = [
            hard_negatives[i]
            for i in np.argsort(-previous_svm.margins(hard_negatives), kind="stable")
        ]
    # Augment the positives. No word contains an underscore, so it models any inserted character.
    augmented = [
        f"{word[:i]}_{word[i:]}" for word in top_positives for i in range(1, len(word))
    ]
    augmented = augmented[: config.max_words // 4]
    signed_counts = np.array(
        [*positives.values(), *[1] * len(augmented), *(-n for n in negatives.values())]
    )
    costs = config.cost * np.sign(signed_counts) * np.sqrt(np.abs(signed_counts))
    landmarks = top_positives and top_positives + hard_negatives[:landmarks_per_class]
    return WordSvm.fit(
        config.kernel, [*positives, *augmented, *negatives], costs, landmarks
    )


def _with_margins(words: DataFrame, svm: WordSvm) -> DataFrame:
    broadcast_svm = words.sparkSession.sparkContext.broadcast(svm)

    def add_margins(batches: Batches) -> Batches:
        for batch in batches:
            margins = broadcast_svm.value.margins(batch["word"].to_pylist())
            yield batch.append_column("margin", pa.array(margins))

    return map_batches(words, add_margins, "word string, count bigint, margin double")


def _calibrate(
    examples: DataFrame, model: ToxicityModel, toxic_fraction: float
) -> np.ndarray:
    """Fit a logistic regression on the features, weighting classes to match ``toxic_fraction``."""
    broadcast_model = examples.sparkSession.sparkContext.broadcast(model)
    feature_names = [f"signal_{index}" for index in range(len(_PRIOR_WEIGHTS))]

    def extract_features(batches: Batches) -> Batches:
        for batch, texts in iter_text_slices(batches):
            features = dict(zip(feature_names, broadcast_model.value.signals(texts).T))
            yield pa.record_batch(
                {"toxic": batch["toxic"].cast(pa.float64()), **features}
            )

    schema = ", ".join(f"{name} double" for name in ["toxic", *feature_names])
    data = np.array(sorted(map_batches(examples, extract_features, schema).collect()))
    labels = data[:, 0]
    features = data[:, 1:]
    weights = _PRIOR_WEIGHTS
    sample_weights = np.where(labels, toxic_fraction, 1 - toxic_fraction)
    sample_weights /= np.where(labels, labels.mean(), 1 - labels.mean())
    for _ in range(50):
        scores = _sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (scores - labels)) + weights - _PRIOR_WEIGHTS
        )
        hessian = (features.T * sample_weights * scores * (1 - scores)) @ features
        step = np.linalg.solve(hessian + np.eye(len(weights)), gradient)
        weights = weights - step / max(1, np.abs(step).max() * 2)
    return weights


def _find_word_spans(
    texts: Sequence[bytes],
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return the text bytes, word start and end offsets, and the index of each text's first word.

    Single letters separated by single spaces are merged into one word.
    """
    words = Words(texts)
    starts = words.starts
    data = np.frombuffer(words.data, np.uint8)
    ends = words.ends - _FINAL_PUNCTUATION.marks(data[words.ends - 1].tobytes())
    is_single_char = ends - starts == 1
    merge_indices = np.flatnonzero(is_single_char[:-1] & is_single_char[1:])
    merge_indices = merge_indices[
        (starts[merge_indices + 1] == ends[merge_indices] + 1)
        & (data[ends[merge_indices]] == ord(" "))
    ]
    starts = np.delete(starts, merge_indices + 1)
    ends = np.delete(ends, merge_indices)
    return words.data, starts, ends, np.searchsorted(starts, words.text_starts)


def _build_margin_cache(svm: WordSvm) -> WordCache:
    def score_words(words: list[bytes]) -> WordResults:
        word_chunks = [
            _split_long_word(_NOT_ALPHANUMERIC.sub("", word.decode().lower()))
            for word in words
        ]
        margins = svm.margins([chunk for chunks in word_chunks for chunk in chunks])
        offsets = sizes_to_offsets([len(chunks) for chunks in word_chunks])[:-1]
        return WordResults(scores=np.maximum.reduceat(margins, offsets))

    return WordCache(score_words)


def _split_long_word(word: str) -> list[str]:
    if len(word) <= _MAX_WORD_LENGTH:
        return [word]
    stride = _MAX_WORD_LENGTH // 2
    return [
        word[i : i + _MAX_WORD_LENGTH] for i in range(0, len(word) - stride, stride)
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
