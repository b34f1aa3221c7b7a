"""An adaptive, context-mixing range coder for blocks of token ids.

Three predictions are mixed for every id: the id frequencies so far (order 0), the id that tends to
follow the previous one (order 1), and the id that tends to follow the previous two (order 2). The
mixing weights are also learned, separately for each pair of context hit histories.

A block is split into *lanes* that share the model and advance in lockstep, each with its own
arithmetic coder, so one vectorized operation encodes thousands of ids. All arithmetic is on
integers, and the model is reset for every block.
"""

import struct
import zlib

import numpy as np

from cupel.llm.batches import lengths_to_offsets, concat_ranges

MAX_ID = 2**21 - 1
IDS_PER_LANE, MAX_LANES = 512, 4096

# A range has at most TOP_BITS bits. Below FLOOR_BITS, renormalization shifts out a 32-bit word.
TOP_BITS, FLOOR_BITS = 62, 30
WEIGHT_BITS, HISTORY_BITS, CONTEXT_BITS = 8, 4, 19
HISTORY_MASK = 2**HISTORY_BITS - 1

# Frequencies and weights are refreshed after 1, 2, 4... steps, and at least this often.
REFRESH_STEPS = 128

# Header fields: id count, lane count, and byte size of the table of lane lengths and distinct ids.
HEADER_FORMAT = "<III"
HEADER_BYTES = struct.calcsize(HEADER_FORMAT)


def compress(ids: np.ndarray) -> bytes:
    """Compress one block of ids between 0 and ``MAX_ID``."""
    if len(ids) and not 0 <= ids.min() <= ids.max() <= MAX_ID:
        raise ValueError(f"Ids must lie between 0 and {MAX_ID}")
    is_present = np.bincount(ids, minlength=1) > 0
    num_lanes = min(max(len(ids) // IDS_PER_LANE, 1), MAX_LANES)
    num_steps = -(-len(ids) // num_lanes)
    symbols = np.zeros(num_lanes * num_steps, np.int64)
    symbols[: len(ids)] = lengths_to_offsets(is_present)[ids]
    words, lengths = _encode(
        symbols.reshape(num_lanes, num_steps).T.copy(),
        _Model(is_present.sum(), num_lanes),
    )
    table = zlib.compress(
        lengths.astype("<u4").tobytes() + np.packbits(is_present).tobytes()
    )
    return (
        struct.pack(HEADER_FORMAT, len(ids), num_lanes, len(table))
        + table
        + words.astype("<u4").tobytes()
    )


def decompress(block: bytes) -> np.ndarray:
    """Decompress one block into ids, as little-endian unsigned 32-bit integers."""
    num_ids, num_lanes, table_bytes = struct.unpack_from(HEADER_FORMAT, block)
    table = zlib.decompress(block[HEADER_BYTES : HEADER_BYTES + table_bytes])
    lengths = np.frombuffer(table, "<u4", num_lanes).astype(np.int64)
    alphabet = np.flatnonzero(
        np.unpackbits(np.frombuffer(table, np.uint8, offset=4 * num_lanes))
    )
    words = np.frombuffer(block, "<u4", offset=HEADER_BYTES + table_bytes)
    grid = _decode(
        words, lengths, -(-num_ids // num_lanes), _Model(len(alphabet), num_lanes)
    )
    return alphabet.astype("<u4")[grid].T.ravel()[:num_ids]


class _Model:
    """The mixture distribution of each lane's next symbol, scaled to ``2**bits``.

    A symbol's interval is its weighted order-0 frequency, preceded by the full weight of each
    context that predicts it.
    """

    def __init__(self, alphabet_size: int, num_lanes: int):
        alphabet_size = max(int(alphabet_size), 1)
        self._frequency_bits = min(
            alphabet_size.bit_length() + 4, FLOOR_BITS - WEIGHT_BITS
        )
        self.bits = self._frequency_bits + WEIGHT_BITS
        self._counts = np.ones(alphabet_size, np.int64)
        # Per pair of hit histories: how often neither prediction, order 1, order 2 or both hit.
        self._outcomes = np.tile([8, 1, 1, 0], (4**HISTORY_BITS, 1))
        # Per context: the predicted symbol in the high bits and its hit history in the low bits.
        self._tables = np.zeros(alphabet_size, np.int32), np.zeros(
            2**CONTEXT_BITS, np.int32
        )
        self._contexts = np.zeros(num_lanes, np.int64), np.zeros(num_lanes, np.int64)
        self._steps = 0
        self._new_symbols = []
        self._new_outcomes = []
        self._predict()

    def find(self, points: np.ndarray) -> np.ndarray:
        """Return the symbols whose intervals contain ``points``."""
        (order1, order2), (base_weight, order1_mass, order2_mass) = (
            self._guesses,
            self._weights,
        )
        is_swapped = order2 < order1
        order1_start = base_weight * self._below.take(order1) + order2_mass * is_swapped
        order2_start = (
            base_weight * self._below.take(order2) + order1_mass * ~is_swapped
        )
        context_mass = np.minimum(np.maximum(points - order1_start, 0), order1_mass)
        context_mass += np.minimum(np.maximum(points - order2_start, 0), order2_mass)
        return self._owners.take((points - context_mass) // base_weight).astype(
            np.int64
        )

    def advance(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute the start and width of each symbol's interval, then update the model."""
        base_weight, *masses = self._weights
        start = base_weight * self._below.take(symbols)
        width = base_weight * self._frequencies.take(symbols)
        outcome = self._state << 2
        actual = symbols.astype(np.int32)
        for order, (prediction, mass) in enumerate(zip(self._guesses, masses)):
            hit = (prediction == actual).astype(np.int32)
            start += mass * (prediction < actual)
            width += mass * hit
            outcome |= hit << order
            history = (self._histories[order] << 1 | hit) & HISTORY_MASK
            next_prediction = prediction + (actual - prediction) * (history == 0)
            self._tables[order].put(
                self._contexts[order], next_prediction << HISTORY_BITS | history
            )
        pair_hash = (symbols << 21 | self._contexts[0]) * 0x2545F4914F6CDD1D
        self._contexts = symbols, pair_hash >> (63 - CONTEXT_BITS) & 2**CONTEXT_BITS - 1
        self._new_symbols.append(symbols)
        self._new_outcomes.append(outcome)
        self._steps += 1
        self._predict()
        return start, width

    def _predict(self) -> None:
        if self._steps % REFRESH_STEPS == 0 or self._steps.bit_count() == 1:
            self._refresh()
        entries = [
            table.take(context) for table, context in zip(self._tables, self._contexts)
        ]
        self._guesses = [entry >> HISTORY_BITS for entry in entries]
        self._histories = [entry & HISTORY_MASK for entry in entries]
        self._state = self._histories[1] << HISTORY_BITS | self._histories[0]
        self._weights = self._mixer.take(self._state, axis=1)

    def _refresh(self) -> None:
        for totals, pending in (self._counts, self._new_symbols), (
            self._outcomes,
            self._new_outcomes,
        ):
            if pending:
                increments = np.bincount(np.concatenate(pending), minlength=totals.size)
                totals += increments.reshape(totals.shape)
                pending.clear()
        free_mass = 2**self._frequency_bits - len(self._counts)
        self._frequencies = (1 + self._counts * free_mass // self._counts.sum()).astype(
            np.int32
        )
        self._below = lengths_to_offsets(self._frequencies).astype(np.int32)
        self._owners = np.repeat(
            np.arange(len(self._counts), dtype=np.int32), self._frequencies
        )

        hit_scores = 2 * self._outcomes[:, 1:3].T + self._outcomes[:, 3]
        context_weights = (
            hit_scores * (2**WEIGHT_BITS - 1) // (2 * self._outcomes.sum(axis=1))
        )
        base_weight = 2**WEIGHT_BITS - context_weights.sum(axis=0)
        self._mixer = np.vstack(
            [base_weight, context_weights << self._frequency_bits]
        ).astype(np.int32)


def _encode(grid: np.ndarray, model: _Model) -> tuple[np.ndarray, np.ndarray]:
    """Encode one row of symbols per step. Return the concatenated words and per-lane counts."""
    num_steps, num_lanes = grid.shape
    low = np.zeros(num_lanes, np.int64)
    range_size = np.full(num_lanes, 1 << TOP_BITS)
    lane_offsets = np.arange(num_lanes) * (num_steps + 1)
    words = np.zeros(num_lanes * (num_steps + 1), np.int64)
    cursor = lane_offsets.copy()
    for symbols in grid:
        start, width = model.advance(symbols)
        scale = range_size >> model.bits
        low += scale * start
        range_size = scale * width
        renorm_lanes = np.flatnonzero(range_size < 1 << FLOOR_BITS)
        words[cursor[renorm_lanes]], remainder = np.divmod(
            low[renorm_lanes], 1 << FLOOR_BITS
        )
        low[renorm_lanes] = remainder << 32
        range_size[renorm_lanes] <<= 32
        cursor[renorm_lanes] += 1
    words[cursor] = -(-low >> FLOOR_BITS)
    lengths = cursor - lane_offsets + 1
    words = words[concat_ranges(lane_offsets, lengths)]
    while (carries := words >> 32).any():
        words &= 2**32 - 1
        words[:-1] += carries[1:]
    return words, lengths


def _decode(
    words: np.ndarray, lengths: np.ndarray, num_steps: int, model: _Model
) -> np.ndarray:
    # Pad each lane with the trailing zeros that the encoder omitted.
    cursor = lengths_to_offsets(lengths + 2)[:-1]
    stream = np.zeros(len(words) + 2 * len(lengths) + 1, np.int64)
    stream[concat_ranges(cursor, lengths)] = words
    lookahead = stream[:-1] << FLOOR_BITS | stream[1:] >> (32 - FLOOR_BITS)
    code = lookahead[cursor]
    range_size = np.full(len(lengths), 1 << TOP_BITS)
    grid = np.empty((num_steps, len(lengths)), np.int32)
    for step in range(num_steps):
        scale = range_size >> model.bits
        grid[step] = symbols = model.find((code // scale).astype(np.int32))
        start, width = model.advance(symbols)
        code -= scale * start
        range_size = scale * width
        renorm_lanes = np.flatnonzero(range_size < 1 << FLOOR_BITS)
        cursor[renorm_lanes] += 1
        code[renorm_lanes] = (
            code[renorm_lanes] << 32 | lookahead[cursor[renorm_lanes]] & 2**32 - 1
        )
        range_size[renorm_lanes] <<= 32
    return grid
