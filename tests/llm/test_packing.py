import os
import random
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelhouse.llm import queries
from reelhouse.llm.bin_completion import (
    best_fit_decreasing,
    complete_bins,
    bin_count_lower_bound,
)
from reelhouse.llm.packing import assemble_sequences, pack_pieces
from reelhouse.llm.tokens import Encoder, tokenize_into_pieces
from tests.llm.corpus import (
    collect_sorted_tuples,
    documents,
    make_edge_case_rows,
    sort_rows,
    generate_text,
)


def tokenizer_file(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(
    rows: list[tuple], tokenizer_path: str, max_tokens: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    pieces = []
    for doc_id, text, *_ in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_idx, start in enumerate(range(0, len(token_ids), max_tokens)):
            chunk = token_ids[start : start + max_tokens]
            pieces.append((doc_id, piece_idx, start, len(chunk), chunk.tobytes()))
    return sort_rows(pieces)


def count_sequences(packed_df, capacity: int) -> int:
    """Count packed sequences, asserting each is contiguous from offset 0 and within capacity."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_sorted_tuples(packed_df, "sequence_id", "offset", "length")
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def optimal_bin_count(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = {tuple(sorted((*loads, first)))} | {
        tuple(sorted((*loads[:i], load + first, *loads[i + 1 :])))
        for i, load in enumerate(loads)
        if load + first <= capacity
    }
    return min(optimal_bin_count(rest, capacity, candidate) for candidate in candidates)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(1, 20), max_size=9) | st.lists(st.integers(4, 10), max_size=10)
)
def test_bin_completion_is_optimal(lengths):
    bins = complete_bins(lengths, 20, max_steps=10**6)
    assert sorted(length for contents in bins for length in contents) == sorted(lengths)
    assert all(sum(contents) <= 20 for contents in bins)
    assert (
        bin_count_lower_bound(lengths, 20)
        <= len(bins)
        == optimal_bin_count(lengths, 20)
    )


def test_bin_completion_beats_best_fit_and_falls_back_at_step_limit():
    lengths = [51, 27, 26, 23, 23, 23] * 6 + [27, 23] * 6
    greedy_bin_count = len(best_fit_decreasing(lengths, 100))
    assert len(complete_bins(lengths, 100, max_steps=10**5)) < greedy_bin_count
    assert len(complete_bins(lengths, 100, max_steps=0)) == greedy_bin_count


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    rows = [*make_edge_case_rows(), (8, "it's  'sa\nb!!  1 23\tx y ́z")]
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), tokenizer_file(name), max_tokens=100
    )
    assert collect_sorted_tuples(pieces_df) == expected_pieces(
        rows, tokenizer_file(name), 100
    )


_TEXT_FRAGMENTS = [*"aZsé1 .,!*')\n", "'S", "J\u030c", "İ", "Σ", "<|endoftext|>"]


@cache
def encoders() -> tuple[Encoder, Tokenizer]:
    reference = Tokenizer.from_file(tokenizer_file())
    reference.encode_special_tokens = True
    return Encoder(reference.to_str()), reference


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(_TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_per_word_encoding_matches_reference_tokenizer(texts):
    encoder, reference = encoders()
    token_ids, offsets = encoder.encode(pa.array(texts))
    actual = [part.tolist() for part in np.split(token_ids, offsets[1:-1])]
    assert actual == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_grouped_packing_is_within_one_sequence_of_global_best_fit(spark):
    rng = random.Random(1)
    lengths = [min(int(rng.lognormvariate(4, 1)) + 1, 256) for _ in range(3000)] + [
        1
    ] * 1500
    pieces_df = spark.createDataFrame(
        [(n, "x", "x") for n in lengths], "length int, row string, offset string"
    )
    packed_df = pack_pieces(pieces_df, 256, group_size=300).cache()
    assert packed_df.columns == ["length", "row", "sequence_id", "offset"]
    assert collect_sorted_tuples(packed_df, "length") == sort_rows(
        (n,) for n in lengths
    )
    assert count_sequences(packed_df, 256) <= len(best_fit_decreasing(lengths, 256)) + 1


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="no length between"):
        pack_pieces(spark.createDataFrame([(length,)], "length int"), 10)


def test_assembled_sequences_preserve_document_tokens(spark):
    docs_df = documents(spark, [(n, generate_text(n, 5 * n)) for n in range(20)])
    packed_df = pack_pieces(
        tokenize_into_pieces(docs_df, tokenizer_file(), 64), 64
    ).cache()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    for row in packed_df.collect():
        assert (
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)]
            == row.ids
        )


def test_empty_input_returns_no_pieces(spark):
    assert queries.packing_layout(documents(spark, [])).count() == 0


def test_query_packs_within_one_sequence_of_lower_bound(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = collect_sorted_tuples(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )
    packed_df = queries.packed_sequences(spark, data_dir).cache()
    pieces = expected_pieces(rows, tokenizer_file(), 2048)
    expected = sort_rows((*piece[:4], zlib.crc32(piece[4])) for piece in pieces)
    assert (
        collect_sorted_tuples(
            packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )
    assert (
        count_sequences(packed_df, 2048)
        <= bin_count_lower_bound([p[3] for p in pieces], 2048) + 1
    )
