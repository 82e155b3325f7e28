"""A deterministic transducer that counts byte-pair encoding (BPE) tokens from left to right.

A state is the *pending* text: the input read since the last token boundary that further input
cannot change. Each character triggers a transition that emits the number of newly finalized
tokens. The transducer is finite (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023)
but far too large to enumerate, so transitions are compiled lazily from the merge priorities and
cached in a fixed-size table.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise

import numpy as np

START_STATE = 0
# End-of-text sentinel that flushes all pending tokens. As a surrogate, it never occurs in text.
END_SYMBOL = "\ud800"

_SYMBOL_BITS = 21
_SLOT_BITS = 22
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_NO_MERGE = float("-inf")


class Transducer:
    """Counts tokens using merge priorities. Unknown characters cost one token per UTF-8 byte."""

    def __init__(
        self, priorities: Mapping[str, float], max_states: int = 400_000
    ) -> None:
        self._priorities = priorities
        self._max_states = max_states
        self._unfinished = {
            piece[:n] for piece in priorities for n in range(1, len(piece))
        }
        bigrams = {pair for piece in priorities for pair in pairwise(map(ord, piece))}
        self._neighbours = np.array(
            [a << _SYMBOL_BITS | b for a, b in bigrams], np.int64
        )
        self._stay_apart = lru_cache(1 << 17)(self._merge_apart)
        self._clear()

    def run(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        states: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run slices of ``symbols`` in parallel from ``states``; return exit states and counts."""
        order = np.argsort(-lengths, kind="stable")
        starts = starts[order]
        states = states[order]
        counts = np.zeros(len(order), np.int64)
        active_per_step = np.searchsorted(
            -lengths[order], -np.arange(lengths.max(initial=0))
        )
        for step, num_active in enumerate(active_per_step):
            transitions = self._transitions(
                states[:num_active] << _SYMBOL_BITS
                | symbols[starts[:num_active] + step]
            )
            states[:num_active] = transitions >> 32
            counts[:num_active] += transitions & 0xFFFFFFFF
        inverse_order = np.argsort(order)
        return states[inverse_order], counts[inverse_order]

    def pending_lengths(self, states: np.ndarray) -> np.ndarray:
        """Return the number of pending characters in each state."""
        return np.array(
            [len(self._pending[state]) for state in states.tolist()], np.int64
        )

    def may_join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each symbol pair occurs in any piece. If not, it is a token boundary."""
        return np.isin(left.astype(np.int64) << _SYMBOL_BITS | right, self._neighbours)

    def trim(self) -> None:
        """Clear the state cache if it exceeds ``max_states``, invalidating existing state ids."""
        if len(self._pending) > self._max_states:
            self._clear()

    def _clear(self) -> None:
        # Each state stores its pending text and the last token's length for each of its prefixes.
        self._pending, self._last_lengths, self._numbers = (
            [""],
            [b"\0"],
            {"": START_STATE},
        )
        # Direct-mapped cache from (state, symbol) to (next state, token count).
        self._table = np.full((1 << _SLOT_BITS, 2), -1, np.int64)

    def _transitions(self, keys: np.ndarray) -> np.ndarray:
        slots = (
            keys.view(np.uint64) * _HASH_FACTOR >> np.uint64(64 - _SLOT_BITS)
        ).view(np.int64)
        entries = self._table.take(slots, axis=0)
        misses = np.flatnonzero(entries[:, 0] != keys)
        if misses.size:
            new_keys, first_indices, inverse = np.unique(
                keys[misses], return_index=True, return_inverse=True
            )
            compiled = np.array(
                [
                    self._compile(*divmod(key, 1 << _SYMBOL_BITS))
                    for key in new_keys.tolist()
                ]
            )
            self._table[slots[misses[first_indices]]] = np.column_stack(
                [new_keys, compiled]
            )
            entries[misses, 1] = compiled[inverse]
        return entries[:, 1]

    def _compile(self, state: int, symbol: int) -> int:
        """Compile a transition, packed as next state (high 32 bits) and count (low 32 bits)."""
        text = self._pending[state] + chr(symbol)
        lengths = self._last_lengths[state]
        lengths += bytes([self._last_token_length(text, lengths)])
        # For any continuation, a token starts at the end of the text or where a partial piece
        # starts. The tokens before each candidate boundary are known; their common prefix is final.
        boundaries = {
            pos for pos in range(len(text)) if text[pos:] in self._unfinished
        } | {len(text)}
        while len(boundaries) > 1:
            boundaries.remove(last := max(boundaries))
            boundaries.add(last - lengths[last])
        finalized_end = pos = boundaries.pop()
        num_emitted = 0
        while pos:
            token = text[pos - lengths[pos] : pos]
            num_emitted += (
                1 if token in self._priorities else len(token.encode(errors="ignore"))
            )
            pos -= len(token)
        pending = text[finalized_end:]
        next_state = self._numbers.setdefault(pending, len(self._pending))
        if next_state == len(self._pending):
            self._pending.append(pending)
            self._last_lengths.append(b"\0" + lengths[finalized_end + 1 :])
        return next_state << 32 | num_emitted

    def _last_token_length(self, text: str, lengths: bytes) -> int:
        """Return the length of the last token in ``text``.

        Exactly one suffix is a token that does not merge with the token preceding it.
        """
        for pos in range(len(text) - 1):
            piece = text[pos:]
            if piece in self._priorities and self._stay_apart(
                text[pos - lengths[pos] : pos], piece
            ):
                return len(piece)
        return 1

    def _merge_apart(self, left: str, right: str) -> bool:
        """Return whether the BPE encoding of ``left + right`` ends with the token ``right``.

        Pairs merge in priority order, with ties going to the leftmost pair.
        """
        tokens = list(left + right)
        while len(tokens) > 1:
            priorities = [
                self._priorities.get(a + b, _NO_MERGE) for a, b in pairwise(tokens)
            ]
            if (max_priority := max(priorities)) == _NO_MERGE:
                break
            pos = priorities.index(max_priority)
            tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]
        return tokens[-1] == right
