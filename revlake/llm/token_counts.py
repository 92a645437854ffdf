"""Exact token counts for documents of any length, in one pass without a shuffle.

A tokenizer uses about 100 bytes of memory per input byte in a single call. Long documents are therefore encoded in
overlapping chunks, which :mod:`revlake.llm.kernels.splicing` merges without changing the tokenization.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from revlake.functions.text import byte_count
from revlake.llm.kernels import splicing


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | Path,
    *,
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each ``text`` in ``docs``, replacing any columns with those names.

    ``tokenizer_file`` is a ``tokenizers`` ``.json`` file or a ``sentencepiece`` ``.model`` file. It is read on the
    driver and broadcast to the executors. Counts match the library's output for the full text, without BOS/EOS
    tokens, truncation or padding. Special-token strings in the text get the library's default handling.

    Null text is treated as empty. Each input row produces one output row, including duplicates, and empty input gives
    an empty result. Text longer than ``chunk_chars`` is encoded in chunks that overlap by ``overlap_chars``; neither
    setting affects the counts.
    """
    tokenizer_path = Path(tokenizer_file)
    if tokenizer_path.suffix not in (".json", ".model"):
        raise ValueError(
            f"a tokenizer is a .json or a .model file, not {tokenizer_path.name}"
        )
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError(
            f"chunk_chars and overlap_chars must be positive, not {chunk_chars} and {overlap_chars}"
        )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_path.suffix, tokenizer_path.read_bytes())
    )

    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = splicing.load_encoder(*broadcast_model.value)
        for texts in batches:
            yield splicing.count_tokens(texts, encoder, chunk_chars, overlap_chars)

    return docs.withColumns(
        {
            "n_bytes": byte_count(col("text")),
            "n_tokens": arrow_udf(count_batch_tokens, "long")("text"),
        }
    )
