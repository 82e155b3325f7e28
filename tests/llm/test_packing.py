"""Tests that sequence packing preserves all token IDs in order and picks minimum-cost cuts."""

from collections import defaultdict
from itertools import accumulate, compress, pairwise, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, create_documents_df
from trendstream.llm import queries
from trendstream.llm.packing import (
    PackingConfig,
    find_optimal_cuts,
    pack,
    build_sequences,
)


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 25)), min_size=1, max_size=9)
)
def test_optimal_cuts_match_brute_force_minimum_cost(steps):
    positions = list(accumulate((gap for gap, _ in steps), initial=0))
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in steps)]))

    def compute_cost(cuts):
        return sum(
            10 - (b - a) + penalties[b] if b - a <= 10 else np.inf
            for a, b in pairwise(cuts)
        )

    candidates = (
        compress(positions, [1, *mask, 1])
        for mask in product([0, 1], repeat=len(steps) - 1)
    )
    cuts = find_optimal_cuts(positions, list(penalties.values()), 10)
    assert (cuts[0], cuts[-1], compute_cost(cuts)) == (
        0,
        positions[-1],
        min(map(compute_cost, candidates)),
    )


@pytest.mark.usefixtures("many_slices")
def test_packing_preserves_all_tokens_in_order_on_edge_cases(
    odd_documents, vocabulary, library_ids
):
    config = PackingConfig(window=256, sentence_penalty=4, run_windows=40)
    pieces = sorted(
        pack(odd_documents, vocabulary, config).collect(),
        key=lambda p: (p.sequence_id, p.offset),
    )
    sequence_lengths = defaultdict(int)
    ids_by_document = defaultdict(list)
    for piece in pieces:
        ids = ids_by_document[piece.copy, piece.doc_id]
        assert (piece.offset, piece.start) == (
            sequence_lengths[piece.sequence_id],
            len(ids),
        )
        ids += np.frombuffer(piece.ids, "<u4", piece.length).tolist()
        sequence_lengths[piece.sequence_id] += piece.length

    sorted_docs = sorted(
        set(EDGE_CASE_DOCUMENTS), key=lambda d: (d.doc_id is not None, d.doc_id)
    )
    expected = {
        (0, document.doc_id): library_ids(document.text) for document in sorted_docs
    }
    expected |= {(copy, 112): expected[0, 112] for copy in (1, 2)}
    assert list(ids_by_document.items()) == list(expected.items())
    assert all(piece.doc_tokens == len(expected[0, piece.doc_id]) for piece in pieces)
    assert (
        list(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= 256
    )


def test_packing_prefers_document_then_sentence_boundaries_and_pads_sequences(
    spark, vocabulary
):
    documents = create_documents_df(
        spark, enumerate(["a b. c d e f", "a b c d. e f g h. i j", "a"])
    )
    pieces = pack(documents, vocabulary, PackingConfig(window=9, sentence_penalty=1))
    rows = build_sequences(pieces, window=9, pad_id=7).sort("sequence_id").collect()
    assert [(row.length, len(row.ids) // 4) for row in rows] == [
        (8, 8),
        (5, 9),
        (8, 8),
        (2, 2),
    ]
    assert np.frombuffer(rows[1].ids, "<u4")[5:].tolist() == [7] * 4


def test_padding_overhead_is_low_on_sample_documents(spark, data_root):
    pieces = queries.packed_pieces(spark, str(data_root / "sf0.01")).collect()
    assert sum(piece.length for piece in pieces) > 0.98 * 4096 * len(
        {p.sequence_id for p in pieces}
    )
