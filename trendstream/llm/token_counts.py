"""Exact token counting with a finite-state transducer built from a SentencePiece BPE model.

Texts are split into fixed-size chunks, regardless of token boundaries, and all chunks are processed
in parallel. A chunk's entry state is unknown, so it gets a *state map* from each possible entry
state to the resulting exit state and token count. A parallel prefix scan composes the maps of each
text (Mytkowicz et al., "Data-Parallel Finite-State Machines", 2014).

A state is a suffix of the text read so far, so within a map it is identified by its length.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from trendstream.llm import batches
from trendstream.llm.transducer import END_SYMBOL, START_STATE, Transducer

CHUNK_CHARS = 512
# Runs from different states almost always converge within this many characters, and are then
# deduplicated.
_CONVERGENCE_CHARS = 24


class StateMaps(NamedTuple):
    """Exit states and token counts, indexed by chunk (row) and entry state (column)."""

    exits: np.ndarray
    counts: np.ndarray


def count_tokens(
    documents: DataFrame, model_path: str, chunk_chars: int = CHUNK_CHARS
) -> DataFrame:
    """Add the UTF-8 size ``n_bytes`` and token count ``n_tokens`` of each full ``text``.

    Counts match SentencePiece, excluding BOS and EOS tokens. Only BPE models with byte fallback
    are supported; others raise ``ValueError``. Null and empty texts have zero tokens. Every row,
    including duplicates, is counted in its input partition, so there is no shuffle.
    """
    model_bytes = Path(model_path).read_bytes()
    TokenCounter(model_bytes).check_against_model()
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model_bytes)

    def count_batch(texts: pa.Array) -> batches.Columns:
        byte_sizes = [len(text) for text in batches.as_bytes(texts)]
        return byte_sizes, _get_cached_counter(broadcast_model.value).count(
            batches.as_strings(texts), chunk_chars
        )

    return batches.with_computed_columns(
        documents, "text", count_batch, "n_bytes long, n_tokens long"
    )


class TokenCounter:
    """Counts tokens using a serialized SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        self._model = processor = SentencePieceProcessor(model_proto=model)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        regular_ids = [
            n
            for n in range(len(processor))
            if not any(check(n) for check in special_checks)
        ]
        self._priorities = {
            processor.id_to_piece(n): processor.get_score(n) for n in regular_ids
        }
        self._transducer = Transducer(self._priorities)

    def count(self, texts: list[str], chunk_chars: int = CHUNK_CHARS) -> np.ndarray:
        """Return the number of tokens in each text."""
        self._transducer.trim()
        normalized = [self._model.normalize(text) + END_SYMBOL for text in texts]
        symbols = np.frombuffer(
            "".join(normalized).encode("utf-32-le", "surrogatepass"), "<u4"
        )
        offsets = batches.lengths_to_offsets([len(text) for text in normalized])
        chunk_counts = -(-np.diff(offsets) // chunk_chars)
        chunk_positions = batches.concat_ranges(0, chunk_counts)
        starts = np.repeat(offsets[:-1], chunk_counts) + chunk_positions * chunk_chars
        lengths = np.minimum(chunk_chars, np.repeat(offsets[1:], chunk_counts) - starts)
        lookback = _CONVERGENCE_CHARS
        # Widen the maps until they have a column for every exit state.
        while (
            maps := self._state_maps(symbols, starts, lengths, lookback)
        ).exits.max() > lookback:
            lookback *= 2
        return prefix_scan(maps, chunk_positions).counts[
            np.cumsum(chunk_counts) - 1, START_STATE
        ]

    def check_against_model(self) -> None:
        """Raise ``ValueError`` if counts differ from the model's on texts built from its pieces."""
        pieces = list(self._priorities)
        texts = ["".join(pieces[n::997]) + "\U0010fffd" for n in range(50)]
        if self.count(texts).tolist() != [
            len(self._model.encode(text)) for text in texts
        ]:
            raise ValueError("expected a byte-pair model with byte fallback")

    def _state_maps(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        lookback: int,
    ) -> StateMaps:
        """Build each chunk's map over its possible entry states, up to ``lookback`` characters."""
        transducer = self._transducer
        # Pending text cannot span two characters that are adjacent in no piece, as at a text's end.
        preceding = symbols.take(
            starts[:, None] - np.arange(1, lookback + 1), mode="wrap"
        )
        mergeable = np.logical_and.accumulate(
            transducer.may_join(preceding[:, 1:], preceding[:, :-1]), axis=1
        )
        num_candidates = np.where(
            preceding[:, 0] == ord(END_SYMBOL), 1, 2 + mergeable.sum(axis=1)
        )
        chunk_ids = np.repeat(np.arange(len(starts)), num_candidates)
        pending_lengths = batches.concat_ranges(0, num_candidates)
        entry_states, _ = transducer.run(
            symbols,
            starts[chunk_ids] - pending_lengths,
            pending_lengths,
            np.full_like(chunk_ids, START_STATE),
        )

        head_lengths = np.minimum(lengths, _CONVERGENCE_CHARS)
        states, head_counts = transducer.run(
            symbols, starts[chunk_ids], head_lengths[chunk_ids], entry_states
        )
        unique_runs, run_indices = np.unique(
            chunk_ids << 32 | states, return_inverse=True
        )
        run_chunk_ids, states = np.divmod(unique_runs, 1 << 32)
        states, tail_counts = transducer.run(
            symbols,
            (starts + head_lengths)[run_chunk_ids],
            (lengths - head_lengths)[run_chunk_ids],
            states,
        )

        maps = StateMaps(*np.zeros((2, len(starts), lookback + 1), np.int64))
        maps.exits[chunk_ids, pending_lengths] = transducer.pending_lengths(states)[
            run_indices
        ]
        maps.counts[chunk_ids, pending_lengths] = head_counts + tail_counts[run_indices]
        return maps


def prefix_scan(maps: StateMaps, chunk_positions: np.ndarray) -> StateMaps:
    """Compose each chunk's map with all preceding maps of the same text.

    ``chunk_positions`` holds each chunk's zero-based position within its text.
    """
    exits = maps.exits.copy()
    counts = maps.counts.copy()
    stride = 1
    while (active := np.flatnonzero(chunk_positions >= stride)).size:
        entry_index = active[:, None], exits[active - stride]
        exits[active], counts[active] = (
            exits[entry_index],
            counts[active - stride] + counts[entry_index],
        )
        stride *= 2
    return StateMaps(exits, counts)


@lru_cache(maxsize=1)
def _get_cached_counter(model: bytes) -> TokenCounter:
    """Return the worker's cached counter, so compiled transitions are reused across tasks."""
    return TokenCounter(model)
