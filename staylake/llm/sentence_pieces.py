"""N-best SentencePiece encoding and decoding of whole documents.

A segmentation's score is the sum of its pieces' scores in the model. For a unigram model that is
its log-probability. A BPE model scores pieces by merge rank, so its best path may differ from the
result of greedy merging, though both decode to the same text.

No piece spans two words, so a document's lattice is a chain of word lattices. Its N best paths can
differ from the best path only in the N - 1 words with the smallest score margin between their top
two segmentations. Viterbi therefore runs once per distinct word, and A* only on those N - 1 words.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.arrays import list_column, sizes_to_offsets
from staylake.llm.lattice import Lattice, Vocabulary
from staylake.llm.memo import WordCache, WordResults, get_worker_instance
from staylake.llm.runtime import Batches, map_batches, prepare_workers
from staylake.llm.texts import iter_text_slices


def encode_n_best(docs: DataFrame, model_path: str, n_best: int = 3) -> DataFrame:
    """Return up to ``n_best`` top-scoring segmentations of each row's ``text``.

    The output columns are ``doc_id``, ``rank`` (0-based), ``score``, ``ids`` and ``round_trips``
    (whether decoding the ids reproduced the text). Tie-breaking depends only on the text. A null
    or empty text has one segmentation with no ids. Rows with a null or duplicate ``doc_id`` are
    encoded normally. Other columns are ignored, and empty input gives an empty result.
    """
    if n_best < 1:
        raise ValueError(f"n_best must be at least 1, not {n_best}")
    model = docs.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    def encode_batches(batches: Batches) -> Batches:
        for batch, texts in iter_text_slices(batches):
            segmenter = get_worker_instance(Segmenter, model.value)
            text_indices, ranks, scores, sequences = zip(
                *segmenter.n_best(texts, n_best)
            )
            ids = list_column(
                np.concatenate(sequences),
                sizes_to_offsets([len(seq) for seq in sequences]),
            )
            round_trips = [
                decoded == texts[i]
                for decoded, i in zip(segmenter.decode(ids), text_indices)
            ]
            columns = {"rank": pa.array(ranks, pa.int32()), "score": scores, "ids": ids}
            doc_ids = batch["doc_id"].take(list(text_indices))
            yield pa.record_batch(
                {"doc_id": doc_ids, **columns, "round_trips": round_trips}
            )

    schema = (
        "doc_id bigint, rank int, score double, ids array<int>, round_trips boolean"
    )
    return map_batches(
        docs.select(F.col("doc_id").cast("bigint"), "text"), encode_batches, schema
    )


def decode(df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, replacing any existing one.

    Control pieces are skipped, and invalid UTF-8 bytes become U+FFFD. A list that is null or
    contains a null decodes to null. An out-of-vocabulary id fails the job.
    """
    prepare_workers(df.sparkSession)
    model = df.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())

    def decode_ids(ids: pa.Array) -> pa.Array:
        texts = get_worker_instance(Segmenter, model.value).decode(ids)
        return pa.array(
            [text and text.decode(errors="replace") for text in texts], pa.string()
        )

    return df.withColumn("text", F.arrow_udf(decode_ids, "string")("ids"))


class Segmenter:
    """Segments texts and decodes token ids within a task."""

    def __init__(self, model: bytes):
        self._vocabulary = Vocabulary(model)
        self._memo = WordCache(self._segment_words)

    def n_best(
        self, texts: Sequence[bytes], n: int
    ) -> Iterator[tuple[int, int, float, np.ndarray]]:
        """Yield (text index, rank, score, ids) for the top ``n`` segmentations of each text."""
        data, word_offsets, text_offsets = _split_into_words(texts)
        entries = self._memo.entries(data, word_offsets[:-1], word_offsets[1:])
        (ids, id_offsets), margins = self._memo.ids(entries), self._memo.scores(entries)

        text_bounds = list(pairwise(text_offsets.tolist()))
        ambiguous = [
            first + _smallest_k_indices(margins[first:end], n - 1)
            for first, end in text_bounds
        ]
        word_bytes = [
            [data[word_offsets[i] : word_offsets[i + 1]] for i in indices]
            for indices in ambiguous
        ]
        lattice = Lattice(self._vocabulary, [b"".join(words) for words in word_bytes])

        for text_index, ((first, end), word_indices) in enumerate(
            zip(text_bounds, ambiguous)
        ):
            fixed_ranges = zip([first, *(word_indices + 1)], [*word_indices, end])
            fixed_ids = [
                ids[id_offsets[start] : id_offsets[stop]]
                for start, stop in fixed_ranges
            ]
            fixed_score = self._vocabulary.scores.take(np.concatenate(fixed_ids)).sum()
            boundaries = list(accumulate(map(len, word_bytes[text_index]), initial=0))
            for rank, (score, pieces, starts) in enumerate(
                islice(lattice.paths(text_index), n)
            ):
                splits = [bisect_left(starts, boundary) for boundary in boundaries]
                parts = fixed_ids[:1]
                for (start, stop), next_fixed_ids in zip(
                    pairwise(splits), fixed_ids[1:]
                ):
                    parts += [pieces[start:stop], next_fixed_ids]
                yield text_index, rank, fixed_score + score, np.concatenate(
                    parts, dtype=np.int32
                )

    def decode(self, ids: pa.ListArray) -> list[bytes | None]:
        """Decode each list of ids to UTF-8 bytes, removing the leading space added by encoding."""
        sizes = ids.value_lengths().fill_null(0).to_numpy()
        pieces = list_column(
            self._vocabulary.spellings.take(ids.flatten()), sizes_to_offsets(sizes)
        )
        texts = pc.if_else(ids.is_valid(), pc.binary_join(pieces, b""), None)
        return [text and text.removeprefix(b" ") for text in texts.to_pylist()]

    def _segment_words(self, words: list[bytes]) -> WordResults:
        return WordResults(*Lattice(self._vocabulary, words).best_paths())


def _split_into_words(texts: Sequence[bytes]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return the concatenated texts, the word byte offsets, and each text's first word index."""
    texts = [text and b" " + text for text in texts]
    data = b"".join(texts)
    offsets = sizes_to_offsets([len(text) for text in texts])
    is_space = np.frombuffer(data, np.uint8) == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return data, word_offsets, np.searchsorted(word_offsets, offsets)


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the sorted indices of the ``k`` smallest values, breaking ties by lowest index."""
    if len(values) <= k:
        return np.arange(len(values))
    candidates = np.flatnonzero(values <= np.partition(values, k)[k])
    return np.sort(candidates[np.argsort(values[candidates], kind="stable")[:k]])
