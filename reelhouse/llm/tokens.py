"""Tokenising documents and cutting them into pieces that fit a training sequence."""

import json
import os
from array import array
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from reelhouse.llm.arrays import (
    lengths_to_offsets,
    find_sorted,
    concat_ranges,
    lengths_to_run_ids,
)
from reelhouse.llm.batches import binary_slices, map_texts
from reelhouse.llm.words import Words, split_words

_ID = np.dtype("<u4")
_STRINGS_PER_CALL = 512
_CACHED_WORDS = 2_000_000
_TRAILING_PUNCTUATION = ".,!?;:#$%&*"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, end_id: int = 0
) -> DataFrame:
    """Rows (doc_id, piece, start, length, ids); `ids` holds little-endian 32-bit token ids.

    A document is its tokens and then `end_id`, so a null or empty text is one piece of length 1.
    Only documents longer than `max_tokens` are cut; `start` counts the ids before a piece. Strings
    of special tokens in a text are ordinary text. Every row is cut on its own, whatever its id.

    `tokenizer_file` is a JSON file of the `tokenizers` library. The driver reads and broadcasts it.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = docs.sparkSession.sparkContext.broadcast(Encoder(file.read()))
    columns = "doc_id long, piece int, start long, length long, ids binary"
    return map_texts(
        docs, partial(_encode_and_split, encoder, max_tokens, end_id), columns
    )


class Encoder:
    """A tokenizer that, where it ignores case and spacing, encodes each different word only once.

    A word's closing marks are encoded apart from it, so "Word," costs nothing after "word". The
    words' ids are remembered in flat arrays, which are emptied when they grow too large.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._tokenizer = None
        self._by_word = _encodes_words_independently(json.loads(definition))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the bounds of each text's ids."""
        if not self._by_word:
            ids, lengths = self._encode_strings(texts)
            return ids, lengths_to_offsets(lengths)
        words = split_words(texts)
        parts = _split_trailing_punctuation(words.vocabulary)
        starts, lengths = self._look_up(parts.vocabulary, parts.vocabulary_hashes())
        ids, bounds = _gather_token_ids(parts, self._ids, starts, lengths)
        return _gather_token_ids(words, ids, bounds[:-1], np.diff(bounds))

    def _forget(self) -> None:
        self._hashes, self._ids = np.zeros(0, np.uint64), np.zeros(0, _ID)
        self._starts = self._lengths = np.zeros(0, np.int32)

    def _look_up(
        self, words: pa.Array, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if len(self._hashes) > _CACHED_WORDS or len(self._ids) > 8 * _CACHED_WORDS:
            self._forget()
        order = np.argsort(hashes)
        new = order[find_sorted(self._hashes, hashes[order]) < 0]
        ids, lengths = self._encode_strings(words.take(new))
        places = np.searchsorted(self._hashes, hashes[new])
        self._hashes = np.insert(self._hashes, places, hashes[new])
        self._starts = np.insert(
            self._starts, places, len(self._ids) + lengths_to_offsets(lengths)[:-1]
        )
        self._lengths = np.insert(self._lengths, places, lengths)
        self._ids = np.concatenate((self._ids, ids))
        found = np.empty(len(hashes), np.int64)
        found[order] = np.searchsorted(self._hashes, hashes[order])
        return self._starts[found], self._lengths[found]

    def _encode_strings(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._tokenizer is None:
            # A task has one core, so the library's own threads would only wait for each other.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.encode_special_tokens = True
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        ids, lengths = array("I"), array("q")
        for first in range(0, len(strings), _STRINGS_PER_CALL):
            for encoding in encode(strings.slice(first, _STRINGS_PER_CALL).to_pylist()):
                ids.extend(encoding.ids)
                lengths.append(len(encoding))
        return np.array(ids, _ID), np.array(lengths, np.int64)


def _gather_token_ids(
    words: Words, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The texts' ids and their bounds, given where in `ids` those of each different word lie."""
    lengths = lengths[words.codes]
    return (
        ids[concat_ranges(starts[words.codes], lengths)],
        lengths_to_offsets(lengths)[words.bounds],
    )


def _split_trailing_punctuation(words: pa.Array) -> Words:
    """Each word as two, of which the second is the marks after its last ASCII letter, if any.

    Only ASCII words are lower-cased: elsewhere case may decide which characters compose.
    """
    words = pc.if_else(pc.string_is_ascii(words), pc.ascii_lower(words), words)
    stems = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    ends_in_letter = pc.ascii_is_alpha(pc.utf8_slice_codeunits(stems, -1))
    stem_lengths = pc.binary_length(pc.if_else(ends_in_letter, stems, words)).to_numpy()
    bounds = lengths_to_offsets(pc.binary_length(words).to_numpy())
    cuts = np.insert(bounds, np.arange(1, len(bounds)), bounds[:-1] + stem_lengths)
    characters = np.frombuffer(words.buffers()[2] or b"", np.uint8)
    encoded = binary_slices(characters, cuts).cast(pa.string()).dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), 2 * np.arange(len(bounds))
    )


def _encodes_words_independently(definition: dict) -> bool:
    """True if a text's ids are its words' ids in a row, whatever their case and spacing.

    That is a matter of the steps before the model, which are tried on words in every spacing.
    """
    tokenizer = Tokenizer.from_str(json.dumps(definition))
    if not tokenizer.pre_tokenizer or not all(
        one["special"] for one in definition["added_tokens"]
    ):
        return False

    def parts(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    words = ["Aa", "b", "1", "23", "'s", "é", ".", "!?", "字", "b", "1", ".", "Aa"]
    alone = [part for word in words for part in parts(word)]
    return all(
        parts(gap + gap.join(words) + gap) == alone for gap in [*" \t\n\v\f\r", " \n "]
    ) and all(
        parts(f"Aa{marks}") == parts("aa") + parts(marks)
        for marks in [*_TRAILING_PUNCTUATION, ".!!"]
    )


def _encode_and_split(
    encoder: Broadcast, max_tokens: int, end_id: int, doc_ids: pa.Array, texts: pa.Array
) -> dict:
    ids, bounds = encoder.value.encode(texts)
    ids = np.insert(ids, bounds[1:], end_id)
    totals = np.diff(bounds) + 1
    counts = -(-totals // max_tokens)
    owner = lengths_to_run_ids(counts)
    piece = concat_ranges(np.zeros(len(counts), int), counts)
    lengths = np.minimum(totals[owner] - piece * max_tokens, max_tokens)
    return {
        "doc_id": doc_ids.take(owner),
        "piece": piece,
        "start": piece * max_tokens,
        "length": lengths,
        "ids": binary_slices(ids, lengths_to_offsets(lengths)),
    }
