"""Pack documents into training sequences in order, choosing cuts by dynamic programming.

The cost function is the total padding plus a penalty for each cut inside a document. Documents
are grouped into *runs* of a few million tokens, and each run is solved optimally and
independently. Runs end on document boundaries and add at most one partially filled sequence each.
Planning shuffles only lengths and sentence boundaries; token ids are shuffled once, to join the plan.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from trendstream.llm import batches
from trendstream.llm.tokenization import Vocabulary, tokenize
from trendstream.operators import running
from trendstream.operators.sizing import get_shuffle_partitions
from trendstream.operators.skew import join_skewed
from trendstream.scratch import materialize

_PLAN_SCHEMA = "row long, copy long, run long, first_sequence long, first_offset long, cuts array<long>"
_PIECES_SCHEMA = (
    "doc_id long, copy long, doc_tokens long, start long, length long, "
    "sequence_id long, offset long, ids binary"
)
_RUNS_PER_SLICE = 10_000


@dataclass(frozen=True)
class PackingConfig:
    """Maximum sequence length and penalties for cutting a document, measured in padding tokens.

    To pack arbitrarily long sentences, a sentence may also be cut every 1/64 of a window, at the
    higher ``mid_sentence_penalty``. Each run contains about ``run_windows`` sequences.
    """

    window: int = 4096
    sentence_penalty: int = 32
    mid_sentence_penalty: int = 256
    run_windows: int = 512

    def __post_init__(self) -> None:
        if min(self.window, self.run_windows) < 1:
            raise ValueError("expected a positive window and run")


def pack(
    documents: DataFrame,
    vocabulary: Vocabulary,
    packing: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece.

    Every token belongs to exactly one piece. A piece holds ``length`` of its document's
    ``doc_tokens`` tokens, beginning at ``start``, as little-endian 32-bit ``ids``. It is placed at
    ``offset`` in ``sequence_id``; both are zero-based and have no gaps.

    Documents are ordered by ``doc_id``, nulls first. Rows with a duplicate id get a zero-based
    ``copy`` number, and each round of copies follows the previous one, like an epoch. A null or
    blank text yields only the end token. The result is independent of the partitioning.
    """
    # Materialize to keep the generated row ids stable, since they are the join key for the plan.
    key_columns = {"row": monotonically_increasing_id(), "content": xxhash64("ids")}
    tokens = materialize(
        tokenize(documents, vocabulary).withColumns(key_columns), "zstd"
    )
    plan = materialize(_build_packing_plan(tokens.drop("ids"), packing))
    sequence_count = F.max(col("first_sequence") + size("cuts") + 1)
    runs = running.with_running_in_slices(
        plan.groupBy("run").agg(sequence_count.alias("used")),
        by=[],
        order=["run"],
        slices=expr(f"run div {_RUNS_PER_SLICE}"),
        used_so_far=running.running_sum("used"),
    )
    first_sequence = col("first_sequence") + col("used_so_far") - col("used")
    global_plan = join_skewed(plan, runs, "run").withColumn(
        "first_sequence", first_sequence
    )
    placed = tokens.select("row", "doc_id", "ids").join(global_plan, "row")
    return batches.map_batches(
        placed, partial(_split_into_pieces, id_type=vocabulary.id_type), _PIECES_SCHEMA
    )


def build_sequences(
    pieces: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return the 32-bit ``ids``, unpadded ``length`` and ``piece_offsets`` per ``sequence_id``.

    Sequences are padded to ``window``, except those whose length is a power of two.
    """
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    length = col("length")
    padded_length = when(bit_count(length) == 1, length).otherwise(window)
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded = rpad(
        ids, (4 * padded_length).cast("int"), lit(pad_id.to_bytes(4, "little"))
    )
    offsets = col("pieces.offset").alias("piece_offsets")
    return grouped.select("sequence_id", padded.alias("ids"), "length", offsets)


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], window: int
) -> list[int]:
    """Return the minimum-cost subset of the sorted ``positions``, including the first and last.

    A window from ``i`` to ``j`` is padded by ``window - positions[j] + positions[i]``, so the best
    cut before ``j`` minimizes ``cost + position`` within one window. A monotonic queue tracks this
    sliding-window minimum.
    """
    predecessors = [0] * len(positions)
    queue = deque([(positions[0], positions[0], 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while queue[0][1] < position - window:
            queue.popleft()
        window_min, _, predecessors[index] = queue[0]
        cost_plus_position = window_min + window + penalties[index]
        while queue and queue[-1][0] >= cost_plus_position:
            queue.pop()
        queue.append((cost_plus_position, position, index))
    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


def _build_packing_plan(sizes: DataFrame, packing: PackingConfig) -> DataFrame:
    """Compute each document's run, start position in that run's sequences, and internal cuts."""
    copies = running.with_running(
        sizes, ["doc_id"], ["content", "row"], copy=running.row_position()
    )
    cumulative_sizes = running.with_running(
        copies, [], ["copy", "doc_id"], end=running.running_sum("n_tokens")
    )
    run = expr(f"(end - n_tokens) div {packing.window * packing.run_windows}")
    runs = cumulative_sizes.withColumn("run", run).repartition(
        get_shuffle_partitions(sizes.sparkSession), "run"
    )
    plan_runs = partial(_plan_runs, packing=packing)
    return batches.map_batches(
        runs.sortWithinPartitions("end"), plan_runs, _PLAN_SCHEMA
    )


def _plan_runs(
    sizes: Iterator[pa.RecordBatch], packing: PackingConfig
) -> Iterator[batches.Columns]:
    for batch in batches.rebatch_by_group(sizes, ["run"]):
        for start, end in pairwise(batches.group_offsets(batch, ["run"])):
            run = batch[start:end]
            bounds = batches.lengths_to_offsets(run["n_tokens"].to_numpy())
            positions, penalties = _candidate_cuts(
                bounds, run["sentence_ends"], packing
            )
            cuts = np.array(
                find_optimal_cuts(
                    positions.tolist(), penalties.tolist(), packing.window
                )
            )
            sequence = np.searchsorted(cuts, bounds[:-1], "right") - 1
            inner_cuts = np.setdiff1d(cuts, bounds, assume_unique=True)
            offsets = np.searchsorted(inner_cuts, bounds)
            doc_cuts = batches.lists(
                inner_cuts - bounds[:-1].repeat(np.diff(offsets)), offsets
            )
            copy = run["copy"].to_numpy() - 1
            yield run["row"], copy, run["run"], sequence, bounds[:-1] - cuts[
                sequence
            ], doc_cuts


def _candidate_cuts(
    bounds: np.ndarray, sentence_ends: pa.ListArray, packing: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return a run's candidate cut positions and their penalties, given its document ``bounds``."""
    doc_starts = bounds[:-1].repeat(sentence_ends.value_lengths().to_numpy())
    sentence_cuts = doc_starts + sentence_ends.flatten().to_numpy()
    boundary_cuts = np.sort(np.r_[bounds, sentence_cuts])
    step = max(packing.window // 64, 1)
    steps = (np.diff(boundary_cuts) - 1) // step
    mid_sentence_cuts = boundary_cuts[:-1].repeat(steps) + step * batches.concat_ranges(
        1, steps
    )
    positions = np.r_[bounds, sentence_cuts, mid_sentence_cuts]
    penalties = np.repeat(
        [0, packing.sentence_penalty, packing.mid_sentence_penalty],
        [len(bounds), len(sentence_cuts), len(mid_sentence_cuts)],
    )
    order = np.argsort(positions)
    return positions[order], penalties[order]


def _split_into_pieces(
    placed: Iterator[pa.RecordBatch], id_type: str
) -> Iterator[batches.Columns]:
    for batch in batches.chunk_batches(placed, "ids"):
        ids, bounds = batches.from_byte_strings(batch["ids"], id_type)
        piece_counts = batch["cuts"].value_lengths().to_numpy() + 1
        doc_index = np.arange(len(batch)).repeat(piece_counts)
        piece_index = batches.concat_ranges(0, piece_counts)
        start = np.zeros_like(piece_index)
        start[piece_index > 0] = batch["cuts"].flatten().to_numpy()
        piece_bounds = np.r_[bounds[doc_index] + start, bounds[-1]]
        yield (
            batch["doc_id"].take(doc_index),
            batch["copy"].take(doc_index),
            np.diff(bounds)[doc_index],
            start,
            np.diff(piece_bounds),
            batch["first_sequence"].to_numpy()[doc_index] + piece_index,
            batch["first_offset"].to_numpy()[doc_index] * (piece_index == 0),
            batches.to_byte_strings(ids.astype("<u4"), piece_bounds),
        )
