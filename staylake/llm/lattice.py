"""SentencePiece segmentation lattices with best-path and n-best decoding.

A forward Viterbi pass computes the best score from the start to every node. A backward A* search
uses these scores as its heuristic. Because the heuristic is exact, the search yields paths in
descending score order without unnecessary expansions (Soong and Huang, ICASSP 1991).
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from staylake.llm.arrays import sizes_to_offsets, offsets_to_parent_indices, run_starts
from staylake.llm.memo import HashIndex

_SPACE_MARK = "▁"
_NO_PIECE = -1


class Vocabulary:
    """A SentencePiece model's pieces, as UTF-8 bytes with literal spaces, and their scores.

    The model must use byte fallback and apply no normalization other than adding one leading
    space. Spaces may only appear at the start of a piece.
    """

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        self.scores = np.array([processor.get_score(piece) for piece in ids])
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        pieces = {
            piece: processor.id_to_piece(piece).replace(_SPACE_MARK, " ").encode()
            for piece in ids
            if not any(is_special(piece) for is_special in special_checks)
        }
        probe_text = "A  ﬁ\n"
        if (
            processor.normalize(probe_text)
            != f" {probe_text}".replace(" ", _SPACE_MARK)
            or not all(map(processor.is_byte, self.byte_ids.tolist()))
            or any(b" " in piece_bytes.lstrip(b" ") for piece_bytes in pieces.values())
        ):
            raise ValueError(
                "the model must be lossless and keep its pieces within words"
            )
        bytes_by_id = pieces | {
            piece: bytes([byte]) for byte, piece in enumerate(self.byte_ids)
        }
        self.spellings = pa.array(
            [bytes_by_id.get(piece, b"") for piece in ids], pa.binary()
        )
        self._build_trie(pieces)

    def matches(self, data: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, end and id of each piece in ``data`` with ``end <= limits[start]``.

        Characters that are not in the vocabulary fall back to byte pieces.
        """
        is_first_byte = data & 0xC0 != 0x80
        starts = np.flatnonzero(is_first_byte)
        ends, states, matches = starts, np.zeros(len(starts), np.int32), []
        while True:
            states = self._trie.find(states.astype(np.uint64) << 8 | data[ends])
            ends, pieces = ends + 1, self._piece_of_state[states]
            matches.append(
                [column[pieces != _NO_PIECE] for column in (starts, ends, pieces)]
            )
            active = np.flatnonzero((states > 0) & (ends < limits[starts]))
            if not len(active):
                break
            starts, ends, states = starts[active], ends[active], states[active]

        char_index = np.cumsum(is_first_byte)
        in_vocabulary = np.zeros(len(data) + 1, bool)
        for starts, ends, _ in matches[:4]:
            in_vocabulary[
                char_index[starts[char_index[starts] == char_index[ends - 1]]]
            ] = True
        unknown = np.flatnonzero(~in_vocabulary[char_index])
        matches.append([unknown, unknown + 1, self.byte_ids[data[unknown]]])
        return tuple(np.concatenate(column) for column in zip(*matches))

    def _build_trie(self, pieces: dict[int, bytes]) -> None:
        transitions, accepting = {}, {}
        for piece, piece_bytes in pieces.items():
            state = 0
            for byte in piece_bytes:
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            accepting[state] = piece
        self._trie = HashIndex(4 * len(transitions))
        self._trie.add(
            np.fromiter(transitions, np.uint64),
            np.fromiter(transitions.values(), np.int32),
        )
        self._piece_of_state = np.full(len(transitions) + 1, _NO_PIECE)
        self._piece_of_state[list(accepting)] = list(accepting.values())


class Lattice:
    """Segmentation lattices for a batch of texts. Each node is a byte boundary in one text."""

    def __init__(self, vocabulary: Vocabulary, texts: Sequence[bytes]):
        offsets = sizes_to_offsets([len(text) for text in texts])
        byte_to_text = offsets_to_parent_indices(offsets)
        data = np.frombuffer(b"".join(texts), np.uint8)
        starts, ends, pieces = vocabulary.matches(data, offsets[1:][byte_to_text])

        text_indices = byte_to_text[starts]
        depths = ends - offsets[text_indices]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        self._sources = (starts + text_indices)[order]
        self._targets = (ends + text_indices)[order]
        self._pieces = pieces[order]
        self._scores = vocabulary.scores[self._pieces]
        self._firsts = offsets[:-1] + np.arange(len(texts))
        self._lasts = offsets[1:] + np.arange(len(texts))

        self._forward = forward = np.full(len(data) + len(texts), -np.inf)
        forward[self._firsts] = 0
        for start, end in itertools.pairwise(
            [*run_starts(depths[order]).tolist(), len(order)]
        ):
            path_scores = forward[self._sources[start:end]] + self._scores[start:end]
            np.maximum.at(forward, self._targets[start:end], path_scores)

    def best_paths(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's best path: piece ids, piece count and margin over the second best."""
        forward, targets = self._forward, self._targets
        slack = forward[targets] - (forward[self._sources] + self._scores)
        best_edge = np.zeros(len(forward), np.intp)
        tight_edges = np.flatnonzero(slack == 0)
        best_edge[targets[tight_edges]] = tight_edges
        slack[best_edge[targets[tight_edges]]] = np.inf
        min_slack = np.full(len(forward), np.inf)
        np.minimum.at(min_slack, targets, slack)

        is_on_path = np.zeros(len(forward), bool)
        nodes = self._lasts
        start_nodes = self._firsts
        while len(active := np.flatnonzero(nodes != start_nodes)):
            nodes = nodes[active]
            start_nodes = start_nodes[active]
            is_on_path[nodes] = True
            nodes = self._sources[best_edge[nodes]]
        counts = np.add.reduceat(is_on_path, self._firsts)
        margins = np.minimum.reduceat(
            np.where(is_on_path, min_slack, np.inf), self._firsts
        )
        return self._pieces[best_edge[is_on_path]], counts, margins

    def paths(self, text_index: int) -> Iterator[tuple[float, list[int], list[int]]]:
        """Yield a text's paths, best first, as (score, piece ids, piece byte offsets)."""
        forward, edge_offsets, sources, pieces, scores = self._by_target
        start = int(self._firsts[text_index])
        end = int(self._lasts[text_index])
        counter = itertools.count()
        # Break ties in favor of the node closest to the start to avoid extra expansions.
        queue = [(-forward[end], end, next(counter), 0.0, None)]
        while queue:
            _, node, _, score, tail = heapq.heappop(queue)
            if node == start:
                edges = []
                while tail:
                    edge, tail = tail
                    edges.append(edge)
                yield score, [pieces[i] for i in edges], [
                    sources[i] - start for i in edges
                ]
            for edge in range(edge_offsets[node], edge_offsets[node + 1]):
                source = sources[edge]
                suffix_score = score + scores[edge]
                estimate = forward[source] + suffix_score
                heapq.heappush(
                    queue,
                    (-estimate, source, next(counter), suffix_score, (edge, tail)),
                )

    @cached_property
    def _by_target(self) -> list[list]:
        order = np.argsort(self._targets, kind="stable")
        edge_offsets = sizes_to_offsets(
            np.bincount(self._targets, minlength=len(self._forward))
        )
        edges = (
            column[order] for column in (self._sources, self._pieces, self._scores)
        )
        return [column.tolist() for column in (self._forward, edge_offsets, *edges)]
