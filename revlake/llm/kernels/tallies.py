"""Message passing that aggregates key counts across a corpus and returns the global totals to each chunk.

Both messages and replies are addressed from a ``sender`` to a ``chunk``. A reply lists its totals in the same order
as the original message, so it can omit the keys.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from revlake.llm.kernels.arrays import (
    from_binary_array,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    to_binary_array,
)

MESSAGES_SCHEMA = "chunk int, sender int, keys binary, counts binary"
REPLIES_SCHEMA = "chunk int, sender int, totals binary"

# A truncated key keeps SHORT_KEY_BYTES bytes in addition to its routing bits. About a million keys reach each chunk
# regardless of corpus size, so roughly one key in a million collides and has another key's count added to its own.
SHORT_KEY_BYTES, WHOLE_KEY_BYTES = 5, 8


class RoutingHop(NamedTuple):
    """One of the ``n_hops`` steps that route a key to the chunk that aggregates it.

    Chunk ids are treated as base-``fan_out`` numbers. Each hop replaces one digit of the id with the key's next digit.
    """

    fan_out: int
    n_hops: int
    last_key_bytes: int
    number: int = 0

    def send(self, sender: pa.Scalar, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Partition ``keys`` (sorted ascending) and their counts into one message per leading digit."""
        digits, lengths = np.unique(
            (keys >> 32) * np.uint64(self.fan_out) >> 32, return_counts=True
        )
        remainders = (
            (keys * np.uint64(self.fan_out)).astype(">u8").view(np.uint8).reshape(-1, 8)
        )
        stride = self.fan_out**self.number
        receivers = (
            sender.as_py()
            + (digits.astype(np.int32) - sender.as_py() // stride % self.fan_out)
            * stride
        )
        columns = [
            to_binary_array(remainders[:, : self._key_bytes()], lengths),
            _encode_varint_counts(counts, lengths),
        ]
        return pa.table(
            [receivers, pa.repeat(sender, len(digits)), *columns],
            ["chunk", "sender", "keys", "counts"],
        )

    def pass_on(self, messages: pa.Table) -> pa.Table:
        """Sum this hop's incoming counts by key and forward them to the next hop."""
        keys, _, sums = self._add_up(messages)
        return self.following().send(messages["chunk"][0], keys, sums)

    def answer(self, messages: pa.Table, replies: pa.Table | None = None) -> pa.Table:
        """Reply to each sender with totals, summed locally on the last hop or taken from the next hop's ``replies``."""
        _, key_indices, totals = self._add_up(messages)
        if replies is not None:
            totals = _decode_varint_counts(replies.sort_by("sender")["totals"]).reshape(
                totals.shape
            )
        n_keys = pc.binary_length(messages["keys"]).to_numpy() // self._key_bytes()
        encoded_totals = _encode_varint_counts(totals[key_indices], n_keys)
        return pa.table(
            {
                "chunk": messages["sender"],
                "sender": messages["chunk"],
                "totals": encoded_totals,
            }
        )

    def following(self) -> RoutingHop:
        return self._replace(number=self.number + 1)

    def _key_bytes(self) -> int:
        routing_bytes = math.ceil(
            (self.n_hops - self.number - 1) * math.log2(self.fan_out) / 8
        )
        return min(WHOLE_KEY_BYTES, self.last_key_bytes + routing_bytes)

    def _add_up(self, messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted distinct keys, each incoming key's index into them, and the summed counts per key."""
        raw_keys = from_binary_array(messages["keys"])[0].reshape(-1, self._key_bytes())
        padded_keys = (
            np.pad(raw_keys, ((0, 0), (0, 8 - self._key_bytes())))
            .view(">u8")
            .ravel()
            .astype(np.uint64)
        )
        keys, inverse = np.unique(padded_keys, return_inverse=True)
        counts = _decode_varint_counts(messages["counts"]).reshape(len(inverse), -1)
        return (
            keys,
            inverse,
            np.column_stack(
                [np.bincount(inverse, column) for column in counts.T]
            ).astype(np.int64),
        )


def with_known_totals(
    func: Callable[..., pa.Table], n_completed: int
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Wrap ``func`` to receive a chunk's rows and the totals of each completed count, in the chunk's key order."""

    def wrapper(rows: pa.Table, replies: pa.Table) -> pa.Table:
        replies = replies.sort_by("sender")
        encoded_totals = (
            replies.filter(pc.equal(replies["count_no"], idx))["totals"]
            for idx in range(n_completed)
        )
        return func(rows, *map(_decode_varint_counts, encoded_totals))

    return wrapper


def _encode_varint_counts(counts: np.ndarray, n_keys: np.ndarray) -> pa.Array:
    """Encode counts as varints, since most are small: seven bits per byte, with the high bit marking the last byte."""
    values = counts.ravel()
    sizes = np.maximum(np.frexp(values)[1] + 6, 7) // 7
    data = (np.repeat(values, sizes) >> 7 * concat_ranges(0, sizes)).astype(
        np.uint8
    ) & 0x7F
    data[lengths_to_offsets(sizes)[1:] - 1] |= 0x80
    return to_binary_array(data, row_sums(sizes, n_keys * math.prod(counts.shape[1:])))


def _decode_varint_counts(messages: pa.ChunkedArray) -> np.ndarray:
    data, _ = from_binary_array(messages)
    sizes = np.diff(np.flatnonzero(data >= 0x80), prepend=-1)
    return row_sums(
        (data & 0x7F).astype(np.int64) << 7 * concat_ranges(0, sizes), sizes
    )
