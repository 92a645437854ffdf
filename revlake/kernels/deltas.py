"""Binary delta encoding and decoding.

A delta stores the lengths of the prefix and suffix that a text shares with its base, followed by the bytes in
between. Those are deflated with the replaced bytes as a preset dictionary, if that reduces their size.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from revlake.kernels.values import python_values

_HEADER_FORMAT = "<II?"
_RAW_DEFLATE = -zlib.MAX_WBITS
_MIN_DEFLATE_BYTES = 128
_REBUILT_BYTES_PER_BATCH = 16 << 20


def binary_delta(base: Column, text: Column) -> Column:
    """Return the delta from the binary value ``base`` to ``text``, or null if ``base`` is null."""
    return arrow_udf(_encode_deltas, "binary")(base, text)


def decode_sorted_deltas(archive: DataFrame) -> DataFrame:
    """Decode each ``payload`` to its full text. It is a snapshot if ``is_whole``, else a delta from the previous row."""
    return archive.mapInArrow(_decode_partition, archive.schema)


def encode_delta(base: bytes, text: bytes) -> bytes:
    prefix_len = _common_prefix_length(base, text)
    suffix_len = _common_prefix_length(base[prefix_len:][::-1], text[prefix_len:][::-1])
    payload = middle = text[prefix_len : len(text) - suffix_len]
    if len(middle) >= _MIN_DEFLATE_BYTES:
        compressor = zlib.compressobj(
            wbits=_RAW_DEFLATE, zdict=base[prefix_len : len(base) - suffix_len]
        )
        payload = min(middle, compressor.compress(middle) + compressor.flush(), key=len)
    return (
        struct.pack(_HEADER_FORMAT, prefix_len, suffix_len, len(payload) < len(middle))
        + payload
    )


def apply_delta(base: bytes, delta: bytes) -> bytes:
    (prefix_len, suffix_len, is_deflated), middle = (
        struct.unpack_from(_HEADER_FORMAT, delta),
        delta[struct.calcsize(_HEADER_FORMAT) :],
    )
    if is_deflated:
        middle = zlib.decompressobj(
            wbits=_RAW_DEFLATE, zdict=base[prefix_len : len(base) - suffix_len]
        ).decompress(middle)
    return base[:prefix_len] + middle + base[len(base) - suffix_len :]


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length], "big") ^ int.from_bytes(
        right[:length], "big"
    )
    return length - (diff_bits.bit_length() + 7) // 8


def _encode_deltas(bases: pa.Array, texts: pa.Array) -> pa.Array:
    pairs = zip(python_values(bases), python_values(texts))
    return pa.array(
        [None if base is None else encode_delta(base, text) for base, text in pairs],
        pa.binary(),
    )


def _decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    text = b""
    for batch in batches:
        texts = []
        n_bytes = 0
        payload_index = batch.schema.get_field_index("payload")
        rows = zip(python_values(batch["is_whole"]), python_values(batch["payload"]))
        for end, (is_snapshot, payload) in enumerate(rows, start=1):
            text = payload if is_snapshot else apply_delta(text, payload)
            texts.append(text)
            n_bytes += len(text)
            if n_bytes >= _REBUILT_BYTES_PER_BATCH or end == len(batch):
                yield batch[end - len(texts) : end].set_column(
                    payload_index, "payload", pa.array(texts, pa.binary())
                )
                texts, n_bytes = [], 0
