"""An adaptive context-mixing range coder for blocks of token ids.

The model is reset for every block, so blocks can be decoded in any order and corruption is limited
to one block. A block is split into *lanes* of consecutive ids. Each lane has its own range coder,
but all lanes share the model and advance in lockstep, so NumPy codes thousands of ids per step.

Block layout, little-endian:

    uint32    CRC-32 of the rest of the block
    uint32    CRC-32 of the ids as 32-bit integers
    uint32    number of ids
    uint32    number of distinct ids
    uint32[]  the distinct ids in ascending order; an id's index here is its *symbol*
    uint16[]  the number of code words in each lane
    uint32[]  the range code of each lane, most significant word first
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from staylake.llm.arrays import sizes_to_offsets

_CHECKSUM = struct.Struct("<I")
_HEADER = struct.Struct("<III")
# Each lane adds ten bytes of overhead, so small blocks use a single lane.
_SMALL_BLOCK_IDS = 4096
_IDS_PER_FURTHER_LANE = 512

# A lane's range stays between 2**_LOW_BITS and 2**_HIGH_BITS.
_LOW_BITS, _HIGH_BITS = 30, 62
_LOW_MASK = (1 << _LOW_BITS) - 1
_WORD_BITS = _HIGH_BITS - _LOW_BITS
_SPARE_BITS = _WORD_BITS - _LOW_BITS

_WEIGHT_BITS, _MAX_SLOT_BITS = 8, 18
_PAIR_SLOTS, _PAIR_MULTIPLIER = 1 << 16, 40503
# A context entry packs the predicted symbol with a saturating hit/miss counter in the low bits.
_CONFIDENCE_BITS = 3
_MAX_CONFIDENCE = (1 << _CONFIDENCE_BITS) - 1


class CorruptBlockError(ValueError):
    """Raised when a block fails checksum validation."""


class _MixtureModel:
    """Per-lane distribution of the next symbol, as a weighted sum of three context models.

    The order-1 and order-2 models each predict the symbol that recently followed the same context.
    Their weights are their hit rates so far, tracked separately for each pair of confidence levels.
    The order-0 model distributes the remaining probability by symbol frequency, in integer *slots*.
    """

    def __init__(self, num_lanes: int, num_symbols: int):
        self._slot_bits = min(num_symbols.bit_length() + 4, _MAX_SLOT_BITS)
        self.total_bits = self._slot_bits + _WEIGHT_BITS
        self._entries = np.zeros(_PAIR_SLOTS + num_symbols, np.int32)
        self._contexts = np.zeros((2, num_lanes), np.intp)
        self._last = np.zeros(num_lanes, np.int32)
        self._counts = np.zeros(num_symbols, np.int64)
        self._outcomes = np.zeros((1 << 2 * _CONFIDENCE_BITS, 4), np.int64)
        self._steps = 0
        self._reweigh()

    def predict(self) -> None:
        """Look up each lane's predicted symbols and the mixing weights of all three models."""
        entries = self._entries.take(self._contexts)
        self._guesses, self._trust = (
            entries >> _CONFIDENCE_BITS,
            entries & _MAX_CONFIDENCE,
        )
        self._situations = self._trust[0] << _CONFIDENCE_BITS | self._trust[1]
        weights = self._learned.take(self._situations, axis=1)
        self._unit = (1 << _WEIGHT_BITS) - weights[0] - weights[1]
        self._spikes = weights << self._slot_bits

    def locate(self, targets: np.ndarray) -> np.ndarray:
        """Return the symbol whose cumulative frequency interval contains each target."""
        if self._owners is None:
            self._owners = np.arange(len(self._slots), dtype=np.int32).repeat(
                self._slots
            )
        boosts = self._spikes
        first_is_lower = self._guesses[0] <= self._guesses[1]
        excess = targets - self._unit * self._slots_below.take(self._guesses)
        excess[0] -= boosts[1] * ~first_is_lower
        excess[1] -= boosts[0] * first_is_lower
        boost_below = np.minimum(np.maximum(excess, 0, out=excess), boosts, out=excess)
        return self._owners.take(
            (targets - boost_below[0] - boost_below[1]) // self._unit
        )

    def observe(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute the start and size of each symbol's interval, then update the model."""
        indices = symbols.astype(np.intp)
        deltas = self._guesses - symbols
        hits = (deltas == 0).astype(np.int32)
        boost_below = self._spikes & deltas >> 31
        hit_boost = self._spikes * hits
        starts = (
            self._unit * self._slots_below.take(indices)
            + boost_below[0]
            + boost_below[1]
        )
        sizes = self._unit * self._slots.take(indices) + hit_boost[0] + hit_boost[1]

        # A miss at zero confidence replaces the prediction with the observed symbol.
        confidence = self._trust + 2 * hits - 1
        replace_mask = confidence >> 31
        confidence -= confidence >> _CONFIDENCE_BITS
        self._entries.put(
            self._contexts,
            self._guesses - (deltas & replace_mask) << _CONFIDENCE_BITS | confidence,
        )
        outcomes = self._situations << 2 | hits[1] << 1 | hits[0]
        self._outcomes += np.bincount(outcomes, minlength=self._outcomes.size).reshape(
            -1, 4
        )
        np.add.at(self._counts, indices, 1)

        self._contexts[0] = indices + _PAIR_SLOTS
        self._contexts[1] = (self._last * _PAIR_MULTIPLIER + symbols) & (
            _PAIR_SLOTS - 1
        )
        self._last, self._steps = symbols, self._steps + 1
        if self._steps.bit_count() == 1:
            self._reweigh()
        return starts, sizes

    def _reweigh(self) -> None:
        """Recompute the weights and slots from the counts. Runs whenever the step count doubles."""
        _, first_only, second_only, both = self._outcomes.T
        hits = np.stack([first_only, second_only + both]) << _WEIGHT_BITS
        self._learned = (hits // (self._outcomes.sum(axis=1) + 1)).astype(np.int32)

        cum_freqs = sizes_to_offsets(2 * self._counts + 1)
        num_symbols = len(self._counts)
        free_slots = (1 << self._slot_bits) - num_symbols
        self._slots_below = (
            np.arange(num_symbols + 1) + cum_freqs * free_slots // cum_freqs[-1]
        ).astype(np.int32)
        self._slots, self._owners = np.diff(self._slots_below), None


def encode_block(ids: np.ndarray) -> bytes:
    """Encode a non-empty array of ids with at most 262,144 distinct values."""
    is_used = np.bincount(ids) > 0
    vocabulary = np.flatnonzero(is_used)
    if not 0 < len(vocabulary) <= 1 << _MAX_SLOT_BITS:
        raise ValueError(f"a block can't hold {len(vocabulary)} distinct ids")
    num_lanes, num_steps = _lane_shape(len(ids))
    symbols = np.resize(
        (np.cumsum(is_used, dtype=np.int32) - 1).take(ids), (num_lanes, num_steps)
    )

    model = _MixtureModel(num_lanes, len(vocabulary))
    low = np.zeros(num_lanes, np.int64)
    width = np.full(num_lanes, 1 << _HIGH_BITS)
    words = np.zeros((num_steps + 2) * num_lanes, np.int64)
    write_pos = np.arange(num_lanes)
    for step_symbols in np.ascontiguousarray(symbols.T):
        model.predict()
        starts, sizes = model.observe(step_symbols)
        width >>= model.total_bits
        low += width * starts
        width *= sizes
        renorm_lanes = (width <= _LOW_MASK).nonzero()[0]
        renorm_low = low[renorm_lanes]
        positions = write_pos[renorm_lanes]
        words[positions], write_pos[renorm_lanes] = (
            renorm_low >> _LOW_BITS,
            positions + num_lanes,
        )
        low[renorm_lanes] = (renorm_low & _LOW_MASK) << _WORD_BITS
        width[renorm_lanes] <<= _WORD_BITS
    words[write_pos], words[write_pos + num_lanes] = (
        low >> _LOW_BITS,
        (low & _LOW_MASK) << _SPARE_BITS,
    )

    lengths = write_pos // num_lanes + 2
    header = _HEADER.pack(zlib.crc32(ids.astype("<u4")), len(ids), len(vocabulary))
    code = _concat_lane_codes(words.reshape(-1, num_lanes)[: lengths.max()], lengths)
    body = b"".join([header, vocabulary.astype("<u4"), lengths.astype("<u2"), code])
    return _CHECKSUM.pack(zlib.crc32(body)) + body


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into ids. Raises :class:`CorruptBlockError` if the block is corrupt."""
    body = memoryview(block)[_CHECKSUM.size :]
    if len(body) < _HEADER.size or _CHECKSUM.unpack_from(block)[0] != zlib.crc32(body):
        raise CorruptBlockError("a block's bytes don't match their checksum")
    checksum, num_ids, num_symbols = _HEADER.unpack_from(body)
    num_lanes, num_steps = _lane_shape(num_ids)
    vocabulary = np.frombuffer(body, "<u4", num_symbols, _HEADER.size)
    lengths = np.frombuffer(body, "<u2", num_lanes, _HEADER.size + vocabulary.nbytes)
    words = np.frombuffer(body[-4 * int(lengths.sum()) :], "<u4").copy()

    model = _MixtureModel(num_lanes, num_symbols)
    symbols = np.empty((num_steps, num_lanes), np.int32)
    read_pos = sizes_to_offsets(lengths)[:-1] + 2
    width = np.full(num_lanes, 1 << _HIGH_BITS)
    value = words[read_pos - 2].astype(np.int64) << _WORD_BITS | words[read_pos - 1]
    for step_symbols in symbols:
        model.predict()
        width >>= model.total_bits
        step_symbols[:] = model.locate((value // width).astype(np.int32))
        starts, sizes = model.observe(step_symbols)
        value -= width * starts
        width *= sizes
        renorm_lanes = (width <= _LOW_MASK).nonzero()[0]
        positions = read_pos[renorm_lanes]
        value[renorm_lanes], read_pos[renorm_lanes] = (
            value[renorm_lanes] << _WORD_BITS | words[positions],
            positions + 1,
        )
        width[renorm_lanes] <<= _WORD_BITS

    ids = vocabulary.take(symbols.T.ravel()[:num_ids])
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("decoded ids don't match their checksum")
    return ids


def _lane_shape(num_ids: int) -> tuple[int, int]:
    """Return the lane count and length. An odd length spreads the lanes evenly over cache sets."""
    num_lanes = 1 + max(num_ids - _SMALL_BLOCK_IDS, 0) // _IDS_PER_FURTHER_LANE
    return num_lanes, -(-num_ids // num_lanes) | 1


def _concat_lane_codes(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the lane codes, given one column of words per lane.

    A word's 33rd bit carries into the previous word. Each code is then shifted so that its first
    two words hold as many bits as the range.
    """
    for row in range(len(words) - 1, 0, -1):
        words[row - 1] += words[row] >> _WORD_BITS
    flat_words = words.astype("<u4").T[np.arange(len(words)) < lengths[:, None]]
    return np.roll(flat_words, 1) << _LOW_BITS | flat_words >> _SPARE_BITS
