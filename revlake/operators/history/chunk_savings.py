"""Estimate storage savings from chunk-level deduplication of each repository's history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat,
    concat_ws,
    count_if,
    inline,
    lit,
    struct,
    substring,
    transform,
    when,
)

from revlake.functions.text import byte_count, digest
from revlake.kernels.chunking import content_defined_chunks
from revlake.model import revisions

# Storage overhead of each reference in a text's chunk list.
REFERENCE_BYTES = 8

_DIGEST_BYTES = 16


def chunk_savings(
    captures: DataFrame, changes: DataFrame, chunk_bytes: int = 64
) -> DataFrame:
    """Compare history size under three storage strategies for each repository with text content.

    ``revision_bytes`` is the full size of all ``n_revisions`` with content, and ``text_bytes`` is the size of the
    ``n_texts`` distinct texts. The ``chunk_bytes`` column is the size of the ``n_chunks`` distinct chunks, which those
    texts reference ``n_references`` times. ``saved_bytes`` is the saving over ``text_bytes`` net of reference overhead,
    and may be negative. Texts are split with a rolling hash, and the ``chunk_bytes`` argument is the target chunk size.

    Content is read once and chunked before the shuffle. Only digests are shuffled, deduplicated within each task.
    """

    def build_entry(
        kind: str, identity: Column, payload: Column, n_references: Column = lit(0)
    ) -> Column:
        key = substring(digest(identity), 1, _DIGEST_BYTES)
        fields = {
            "kind": lit(kind),
            "key": key,
            "n_bytes": byte_count(payload),
            "n_references": n_references,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    content = col("content")
    chunked = (
        revisions(captures, changes)
        .dropna(subset="content")
        .withColumn("chunks", content_defined_chunks(content, chunk_bytes))
    )
    entries = concat(
        array(
            build_entry("revision", concat_ws(" ", "is_change", "revision_id"), content)
        ),
        array(build_entry("text", content, content, array_size("chunks"))),
        transform("chunks", lambda chunk: build_entry("chunk", chunk, chunk)),
    )
    agg_exprs = []
    for kind in ("revision", "text", "chunk"):
        matches_kind = col("kind") == kind
        n_bytes = F.sum(when(matches_kind, col("n_bytes")).otherwise(0))
        agg_exprs += [
            count_if(matches_kind).alias(f"n_{kind}s"),
            n_bytes.alias(f"{kind}_bytes"),
        ]
    distinct_entries = chunked.select("repo_id", inline(entries)).distinct()
    sizes = distinct_entries.groupBy("repo_id").agg(
        *agg_exprs, F.sum("n_references").alias("n_references")
    )
    stored_bytes = col("chunk_bytes") + col("n_references") * REFERENCE_BYTES
    return sizes.withColumn("saved_bytes", col("text_bytes") - stored_bytes)
