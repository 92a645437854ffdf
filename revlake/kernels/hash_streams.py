"""Streaming SHA-256 over sorted rows, holding one batch in memory at a time."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from revlake.kernels.values import python_values


def hash_sorted_pieces(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], separator: str
) -> DataFrame:
    """Hash each column's non-null values, joined by ``separator``, per group of consecutive rows with equal ``keys``."""

    def hash_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        )
        for key, group in groupby(rows, key=lambda row: row.select(keys)):
            hashers, seen_columns = {name: hashlib.sha256() for name in columns}, set()
            for name, value in (
                (name, row[name][0]) for row in group for name in columns
            ):
                if value.is_valid:
                    hashers[name].update(
                        separator.encode() if name in seen_columns else b""
                    )
                    hashers[name].update(value.as_buffer())
                    seen_columns.add(name)
            yield pa.record_batch(
                [*key.columns, *([hasher.hexdigest()] for hasher in hashers.values())],
                [*keys, *columns],
            )

    df = df.select(*keys, *columns)
    return df.mapInArrow(hash_groups, df.schema.toNullable())


def hash_chain_sorted(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Compute a hash chain per ``key`` and column, replacing each value with the hash of the previous hash and the value.

    Nulls stay null and are skipped in the chain.
    """

    def chain_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain_states = dict.fromkeys(columns, (None, ""))
        for batch in batches:
            for name in columns:
                (prev_key, prev_hash), values = chain_states[name], python_values(
                    batch[name]
                )
                for index, row_key in enumerate(python_values(batch[key])):
                    if values[index] is not None:
                        hash_input = (
                            prev_hash if row_key == prev_key else ""
                        ) + values[index]
                        values[index] = prev_hash = hashlib.sha256(
                            hash_input.encode()
                        ).hexdigest()
                        prev_key = row_key
                chain_states[name] = prev_key, prev_hash
                batch = batch.set_column(
                    batch.column_names.index(name),
                    name,
                    pa.array(values, batch[name].type),
                )
            yield batch

    return df.mapInArrow(chain_hashes, df.schema.toNullable())
