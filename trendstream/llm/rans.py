"""A static range asymmetric numeral system (rANS) codec for token ids.

Ids are encoded in independent *blocks* using one frequency table. Within a block, interleaved
coders share one stream of 32-bit words (Giesen, "Interleaved entropy coders", 2014). A block's
*checkpoint* stores the coder states, its stream offset and a checksum of its ids, so blocks can be
decoded and verified individually or in parallel.
"""

from __future__ import annotations

import zlib

import numpy as np

PRECISION = 22
LANES = 16
BLOCK_TOKENS = 1024 * LANES
CHECKPOINT = np.dtype(
    [("states", "<i8", LANES), ("first_word", "<u4"), ("crc32", "<u4")]
)

# Invariant: between symbols, every state is in [2 ** 31, 2 ** 63).
_STATE_LOWER_BOUND = 1 << 31


class CorruptBlockError(ValueError):
    """Raised when a block does not decode to the ids that were written."""


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale ``counts`` to sum to ``2 ** PRECISION``, keeping every nonzero count at least 1."""
    is_present = counts > 0
    remaining_slots = (1 << PRECISION) - is_present.sum()
    if remaining_slots < 0:
        raise ValueError(f"expected at most {1 << PRECISION} different ids")
    frequencies = is_present + (counts / max(counts.sum(), 1) * remaining_slots).astype(
        np.int64
    )
    frequencies[counts.argmax()] += (1 << PRECISION) - frequencies.sum()
    return frequencies


class Coder:
    """An rANS encoder and decoder using a frequency table from ``scaled_frequencies``."""

    def __init__(self, frequencies: np.ndarray) -> None:
        if frequencies.sum() != 1 << PRECISION:
            raise ValueError("the frequency table is incomplete")
        # An extra symbol pads the last block. It has probability 1, so it leaves states unchanged.
        self._filler = len(frequencies)
        self._frequency = np.r_[frequencies, 1 << PRECISION]
        self._first_slot = np.r_[np.cumsum(frequencies) - frequencies, 0]
        symbols = np.arange(len(frequencies), dtype=np.min_scalar_type(self._filler))
        self._symbol_of_slot = symbols.repeat(frequencies)

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """Encode ``ids`` in blocks and return the serialized checkpoints and word stream."""
        checkpoints = np.zeros(-(-len(ids) // BLOCK_TOKENS), CHECKPOINT)
        symbols = np.full(
            (len(checkpoints), _count_steps(len(ids)), LANES), self._filler, np.int32
        )
        symbols.reshape(-1)[: len(ids)] = ids
        if not self._frequency[ids].all():
            raise ValueError("an id is missing from the frequency table")
        words = np.empty(symbols.shape, "<u4")
        is_written = np.empty(symbols.shape, bool)
        states = np.full((len(checkpoints), LANES), _STATE_LOWER_BOUND)
        for step in reversed(range(symbols.shape[1])):
            frequency = self._frequency.take(symbols[:, step])
            is_written[:, step] = needs_renorm = states >> 63 - PRECISION >= frequency
            words[:, step] = states
            quotient, remainder = np.divmod(
                np.where(needs_renorm, states >> 32, states), frequency
            )
            states = (
                (quotient << PRECISION)
                + remainder
                + self._first_slot.take(symbols[:, step])
            )
        sizes = np.count_nonzero(is_written, axis=(1, 2))
        checkpoints["states"], checkpoints["first_word"] = (
            states,
            np.cumsum(sizes) - sizes,
        )
        checkpoints["crc32"] = _block_checksums(ids.astype("<u4"))
        return checkpoints.tobytes(), words[is_written].tobytes()

    def decode(self, checkpoints: bytes, words: bytes, count: int) -> np.ndarray:
        """Decode ``count`` ids from consecutive blocks. Raise ``CorruptBlockError`` if corrupt."""
        if (
            len(checkpoints) != -(-count // BLOCK_TOKENS) * CHECKPOINT.itemsize
            or len(words) % 4
        ):
            raise CorruptBlockError("the blocks are cut short")
        headers = np.frombuffer(checkpoints, CHECKPOINT)
        stream = np.frombuffer(words + bytes(4), "<u4")
        states = headers["states"]
        last_read = headers["first_word"].astype(np.int64)[:, None] - 1
        ids = np.empty((len(headers), _count_steps(count), LANES), "<u4")
        last_block_size = count - (len(headers) - 1) * BLOCK_TOKENS
        for step in range(ids.shape[1]):
            slots = states & (1 << PRECISION) - 1
            ids[:, step] = symbols = self._symbol_of_slot.take(slots).astype(np.intp)
            symbols[-1, max(last_block_size - step * LANES, 0) :] = self._filler
            states = self._frequency.take(symbols) * (states >> PRECISION)
            states += slots - self._first_slot.take(symbols)
            needs_renorm = states < _STATE_LOWER_BOUND
            last_read = last_read[:, -1:] + needs_renorm.cumsum(axis=1)
            states = np.where(
                needs_renorm, states << 32 | stream.take(last_read, mode="clip"), states
            )
        ids = ids.reshape(-1)[:count]
        is_corrupt = (states != _STATE_LOWER_BOUND).any(axis=1) | (
            headers["crc32"] != _block_checksums(ids)
        )
        if is_corrupt.any():
            raise CorruptBlockError(
                f"blocks {np.flatnonzero(is_corrupt).tolist()} are damaged"
            )
        return ids


def _count_steps(count: int) -> int:
    return -(-min(count, BLOCK_TOKENS) // LANES)


def _block_checksums(ids: np.ndarray) -> list[int]:
    return [
        zlib.crc32(ids[start : start + BLOCK_TOKENS])
        for start in range(0, len(ids), BLOCK_TOKENS)
    ]
