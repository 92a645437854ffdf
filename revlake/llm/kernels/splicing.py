"""Tokenize long texts in overlapping chunks, producing exactly the same tokens as a single pass.

A tokenizer splits text into *words* (pre-tokens) from left to right and encodes each independently. Where a word
ends depends on a few characters of lookahead, never on the text before its start. Therefore:

* A chunk that matches the full-text tokenization at a word boundary keeps matching until shortly before its end.
* The next chunk may start mid-word and be misaligned at first. Once it shares a boundary with the valid part of the
  previous chunk, it splits the rest exactly as the full text would be split.

Chunks are spliced at these *stable* boundaries. Comparing tokens is not enough: in a long run of one letter, they
match at many offsets that are not boundaries in the full text.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from revlake.kernels.values import python_values
from revlake.llm.kernels.arrays import from_binary_array, lengths_to_offsets, row_sums
from revlake.llm.kernels.words import text_slices

# Maximum tokenizer lookahead past the end of a word, in addition to the length of a special token. It is bounded
# both in characters and in words of any length.
_LOOK_AHEAD_CHARS, _LOOK_AHEAD_WORDS = 16, 2

_ENCODE_BATCH_BYTES = 1 << 16


class Encoder(Protocol):
    special_chars: int
    """Length of the longest special token, which is extracted before pre-tokenization."""

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. Intended for short texts."""

    def encode(self, text: str) -> tuple[list[int], list[tuple[int, int]]]:
        """Return the token ids and a (character offset, first token index) pair for each word after the first."""


class _Chunk(NamedTuple):
    start: int
    end: int
    ids: list[int]
    boundaries: dict[int, int]
    """Token index of each word boundary, keyed by full-text offset. Excludes boundaries near the chunk's ends."""


def load_encoder(suffix: str, model: bytes) -> Encoder:
    return {".json": _TokenizersEncoder, ".model": _SentencePieceEncoder}[suffix](model)


def count_tokens(
    texts: pa.Array, encoder: Encoder, chunk_chars: int, overlap_chars: int
) -> pa.Array:
    texts = texts.fill_null("")
    is_long = pc.utf8_length(texts).to_numpy() > chunk_chars
    counts = np.zeros(len(texts), np.int64)
    counts[~is_long] = encoder.count(texts.filter(~is_long))
    for row in np.flatnonzero(is_long):
        counts[row] = sum(
            map(
                len,
                encode_in_chunks(
                    texts[row].as_py(), encoder, chunk_chars, overlap_chars
                ),
            )
        )
    return pa.array(counts)


def encode_in_chunks(
    text: str, encoder: Encoder, chunk_chars: int, overlap_chars: int
) -> Iterator[list[int]]:
    """Yield the token ids of ``text`` chunk by chunk, tripling the overlap whenever it has no stable boundary."""
    margin = encoder.special_chars + _LOOK_AHEAD_CHARS

    def encode_chunk(start: int, end: int) -> _Chunk:
        ids, words = encoder.encode(text[start:end])
        boundaries = {
            start + pos: idx
            for pos, idx in words[:-_LOOK_AHEAD_WORDS]
            if margin <= pos <= end - start - margin
        }
        return _Chunk(start, end, ids, boundaries)

    current, first_token, overlap = encode_chunk(0, chunk_chars), 0, overlap_chars
    while current.end < len(text):
        next_chunk = encode_chunk(
            max(current.end - overlap, current.start), current.end + chunk_chars
        )
        splice_pos = next(
            (
                pos
                for pos in next_chunk.boundaries
                if current.boundaries.get(pos, -1) >= first_token
            ),
            None,
        )
        if splice_pos is None:
            current, overlap = (
                encode_chunk(current.start, current.end + overlap),
                3 * overlap,
            )
        else:
            yield current.ids[first_token : current.boundaries[splice_pos]]
            current, first_token, overlap = (
                next_chunk,
                next_chunk.boundaries[splice_pos],
                overlap_chars,
            )
    yield current.ids[first_token:]


class _TokenizersEncoder:
    def __init__(self, model: bytes) -> None:
        from tokenizers import Tokenizer

        # Disable parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # The post-processor only adds special tokens and trims offsets. Drop it so words start at their first byte.
        config = json.loads(model) | {
            "truncation": None,
            "padding": None,
            "post_processor": None,
        }
        self._tokenizer = Tokenizer.from_str(json.dumps(config))
        self.special_chars = max(
            (len(token["content"]) for token in config["added_tokens"]), default=0
        )
        self._is_plain = _is_plain_byte_level(config)

    def count(self, texts: pa.Array) -> np.ndarray:
        return self._count_pooled(texts) if self._is_plain else self._count_each(texts)

    def encode(self, text: str) -> tuple[list[int], list[tuple[int, int]]]:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        word_ids = encoding.word_ids
        spans = encoding.offsets
        word_starts = (
            idx for idx in range(1, len(word_ids)) if word_ids[idx] != word_ids[idx - 1]
        )
        return encoding.ids, [
            (spans[idx][0], idx)
            for idx in word_starts
            if spans[idx][0] >= spans[idx - 1][1]
        ]

    def _count_each(self, texts: pa.Array) -> np.ndarray:
        text_batches = (
            python_values(batch) for batch in text_slices(texts, _ENCODE_BATCH_BYTES)
        )
        encoded_batches = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in text_batches
        )
        return np.array(
            [len(encoding) for batch in encoded_batches for encoding in batch], np.int64
        )

    def _count_pooled(self, texts: pa.Array) -> np.ndarray:
        """Count tokens per text, deduplicating segments across all texts so that each is encoded only once."""
        segments, n_segments = zip(*map(_split_at_safe_boundaries, text_slices(texts)))
        dict_encoded = pa.chunked_array(segments).dictionary_encode().combine_chunks()
        counts = self._count_each(dict_encoded.dictionary).astype(np.int32)[
            dict_encoded.indices.to_numpy()
        ]
        return row_sums(counts, np.concatenate(n_segments))


def _split_at_safe_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at guaranteed word boundaries, returning the segments and the segment count per text.

    In plain byte-level BPE, a word always starts at a space after a visible character, and at a comma or full stop
    after a letter. Only ASCII and the two-byte characters from U+00C0 up, which include no whitespace, are checked.
    """
    data, sizes = from_binary_array(texts)
    before, after = data[:-1], data[1:]
    follows_visible = (before >= ord("!")) & (before <= ord("~"))
    follows_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    follows_letter = (before >= ord("a")) & (before <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = follows_visible & (after == ord(" ")) | follows_letter & (
        (after == ord(",")) | (after == ord("."))
    )
    is_boundary[lengths_to_offsets(sizes)] = True
    offsets = np.flatnonzero(is_boundary).astype(np.int32)
    segments = pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return segments, np.diff(np.searchsorted(offsets, lengths_to_offsets(sizes)))


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the standard ByteLevel regex alone controls splitting around spaces, commas and full stops."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    has_conflicting_tokens = any(
        token["lstrip"] or token["rstrip"] or set(token["content"]) & set(" ,.")
        for token in config["added_tokens"]
    )
    return uses_byte_level_regex and not (
        pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or has_conflicting_tokens
    )


class _SentencePieceEncoder:
    """SentencePiece encoder. Words start at whitespace, provided no vocabulary piece spans such a boundary."""

    special_chars = 0
    _SPACE = "\N{LOWER ONE EIGHTH BLOCK}"

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self._processor = SentencePieceProcessor(model_proto=model, num_threads=1)
        pieces = self._processor.id_to_piece(list(range(len(self._processor))))
        self._has_words = not any(
            self._SPACE in piece.lstrip(self._SPACE) for piece in pieces
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        return np.array(
            [len(self._processor.encode(text)) for text in python_values(texts)],
            np.int64,
        )

    def encode(self, text: str) -> tuple[list[int], list[tuple[int, int]]]:
        encoding = self._processor.encode(text, out_type="offset_mapping")
        pieces = encoding["pieces"]
        spans = encoding["offsets"]
        word_starts = (
            idx
            for idx in range(1, len(pieces))
            if pieces[idx - 1][-1] != pieces[idx][0] == self._SPACE
        )
        return encoding["ids"], [
            (spans[idx][0], idx) for idx in word_starts if self._has_words
        ]
