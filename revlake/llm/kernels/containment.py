"""Containment search: build a size-partitioned MinHash index of short texts and query it with long texts."""

from __future__ import annotations

import string
from collections.abc import Iterator
from fractions import Fraction
from itertools import compress
from typing import TypedDict

import numpy as np
import pyarrow as pa

from revlake.kernels.values import python_values
from revlake.llm.kernels.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    row_sums,
    sorted_unique_per_row,
    to_list_array,
)
from revlake.llm.kernels.bloom_blocks import probe
from revlake.llm.kernels.words import (
    WHITESPACE,
    shingle_hashes,
    text_slices,
    word_hashes,
)

MATCHES_TYPE = "array<struct<item_id: long, n_shared: long, n_item_shingles: long>>"
ITEM_TYPE = "struct<width: long, shingles: array<long>, sketch_size: long, least_shared: long, least_hits: long>"

_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct(
        [(name, pa.int64()) for name in ("item_id", "n_shared", "n_item_shingles")]
    )
)
_SEPARATORS = WHITESPACE + string.punctuation.encode()

# Extra sketch hashes beyond the number a match may miss, so that one shared phrase does not produce a candidate.
_SPARE_HASHES = 4
_FLAGS_PER_HASH = 32


class SizePartition(TypedDict):
    """Items whose shingle counts are within a factor of two. Item indices are local to the partition."""

    width: int
    item_ids: list[int | None]
    sizes: np.ndarray
    starts: np.ndarray
    shingles: np.ndarray
    least_shared: np.ndarray
    """Minimum number of shared shingles required to match each item."""
    least_hits: np.ndarray
    """Minimum number of sketch hits for each item, implied by ``least_shared``."""
    sketch_hashes: np.ndarray
    """The hashes of all sketches in ascending order."""
    sketch_items: np.ndarray
    is_sketched: np.ndarray
    """Lookup table, indexed by a hash's low bits, of whether any sketch may contain that hash."""


def build_index(
    items: pa.Table, width: int, threshold: Fraction
) -> list[SizePartition]:
    """Partition and sketch the texts of ``items``. A text shorter than ``width`` words becomes one narrower shingle."""
    widths, shingles, sizes = _item_shingles(items["text"], width)
    size_classes, partitions = np.frexp(sizes)[1], []
    for item_width in range(1, width + 1):
        for size_class in np.unique(size_classes[widths == item_width]):
            in_partition = (widths == item_width) & (size_classes == size_class)
            item_ids = items["item_id"].filter(in_partition).to_pylist()
            partitions.append(
                _sketch_partition(
                    item_width,
                    item_ids,
                    shingles[np.repeat(in_partition, sizes)],
                    sizes[in_partition],
                    threshold,
                )
            )
    return partitions


def find_contained_items(texts: pa.Array, index: list[SizePartition]) -> pa.Array:
    """Return the indexed items contained in each text."""
    results = []
    for batch in text_slices(texts):
        words = _casefolded_word_hashes(batch)
        shingles = {
            width: shingle_hashes(*words, width)
            for width in {partition["width"] for partition in index}
        }
        matches = [[] for _ in range(len(batch))]
        for partition in index:
            for text_idx, hashes, candidates in _candidates(
                partition, *shingles[partition["width"]]
            ):
                matches[text_idx].extend(
                    _iter_verified_matches(partition, candidates, hashes)
                )
        results.append(pa.array(matches, _MATCHES_ARROW_TYPE))
    return pa.concat_arrays(results)


def build_index_entries(texts: pa.Array, width: int, threshold: Fraction) -> pa.Array:
    """Build one entry per text for a distributed index. Sketch size depends on the size partition's upper bound."""
    entries = []
    for batch in text_slices(texts):
        widths, shingles, sizes = _item_shingles(batch, width)
        upper_bounds = (1 << np.frexp(sizes)[1].astype(np.int64)) - 1
        fields = [
            widths,
            to_list_array(shingles.view(np.int64), sizes),
            *_compute_match_thresholds(sizes, upper_bounds, threshold),
        ]
        names = ["width", "shingles", "sketch_size", "least_shared", "least_hits"]
        entries.append(pa.StructArray.from_arrays(fields, names))
    return pa.concat_arrays(entries)


def prefilter_shingles(
    texts: pa.Array, blocks: np.ndarray, widths: list[int]
) -> pa.Array:
    """Return each text's distinct shingles of the given ``widths`` that pass the Bloom filter ``blocks``."""
    results = []
    for batch in text_slices(texts):
        words = _casefolded_word_hashes(batch)
        hits = [np.empty((2, 0), np.int64)]
        for width in widths:
            hashes, counts = shingle_hashes(*words, width)
            is_hit = probe(blocks, hashes.view(np.int64))
            hits.append(
                np.stack(
                    [
                        lengths_to_row_indices(counts)[is_hit],
                        hashes.view(np.int64)[is_hit],
                    ]
                )
            )
        text_indices, hashes = np.hstack(hits)
        results.append(
            to_list_array(
                *sorted_unique_per_row(
                    hashes[np.argsort(text_indices)],
                    np.bincount(text_indices, minlength=len(batch)),
                )
            )
        )
    return pa.concat_arrays(results)


def verify_candidates(
    texts: pa.Array, candidates: pa.Array, widths: list[int]
) -> pa.Array:
    """Return, for each text, the candidate items that share at least ``least_shared`` of their ``shingles`` with it."""
    matches = []
    for hashes, items in zip(
        _iter_sorted_shingles(texts, widths),
        (candidate_list.values for candidate_list in candidates),
    ):
        item_shingles = items.field("shingles")
        sizes = item_shingles.value_lengths().to_numpy()
        n_shared = row_sums(
            _isin_sorted(hashes, item_shingles.flatten().to_numpy().view(np.uint64)),
            sizes,
        )
        overlaps = zip(items.field("item_id").to_pylist(), n_shared, sizes)
        matches.append(
            list(compress(overlaps, n_shared >= items.field("least_shared").to_numpy()))
        )
    return pa.array(matches, _MATCHES_ARROW_TYPE)


def _iter_sorted_shingles(texts: pa.Array, widths: list[int]) -> Iterator[np.ndarray]:
    for words in map(_casefolded_word_hashes, text_slices(texts)):
        shingles = (shingle_hashes(*words, width) for width in widths)
        shingles_by_text = zip(
            *(
                np.split(hashes, lengths_to_offsets(counts)[1:])[:-1]
                for hashes, counts in shingles
            )
        )
        yield from (
            np.sort(np.concatenate(shingles_by_width))
            for shingles_by_width in shingles_by_text
        )


def _item_shingles(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each item's shingle width, sorted distinct shingles and distinct shingle count."""
    words, counts = _casefolded_word_hashes(texts)
    widths, (shingles, sizes) = np.minimum(counts, width), shingle_hashes(
        words, counts, width
    )
    for item_width in range(1, width):
        has_width = widths == item_width
        short_shingles, _ = shingle_hashes(
            words[np.repeat(has_width, counts)], counts[has_width], item_width
        )
        shingles[np.repeat(has_width, sizes)] = short_shingles
    return widths, *sorted_unique_per_row(shingles, sizes)


def _compute_match_thresholds(
    sizes: np.ndarray, upper_bounds: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, ...]:
    """Return each item's sketch size and the minimum shared shingles and sketch hits required for a match."""
    max_missing = (
        upper_bounds
        * (threshold.denominator - threshold.numerator)
        // threshold.denominator
    )
    sketch_sizes = np.minimum(sizes, max_missing + _SPARE_HASHES)
    min_shared = -(-sizes * threshold.numerator // threshold.denominator)
    return sketch_sizes, min_shared, sketch_sizes - (sizes - min_shared)


def _casefolded_word_hashes(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    casefolded = pa.array(
        [text and text.casefold() for text in python_values(texts)], pa.large_string()
    )
    return word_hashes(casefolded, _SEPARATORS)


def _sketch_partition(
    width: int,
    item_ids: list,
    shingles: np.ndarray,
    sizes: np.ndarray,
    threshold: Fraction,
) -> SizePartition:
    """Build a partition with a bottom-k sketch of each item, where the partition's largest item determines k."""
    sketch_sizes, min_shared, min_hits = _compute_match_thresholds(
        sizes, sizes.max(), threshold
    )
    starts = lengths_to_offsets(sizes)[:-1]
    hashes = shingles[concat_ranges(starts, sketch_sizes)]
    order = np.argsort(hashes)
    is_sketched = np.zeros(1 << (len(hashes) * _FLAGS_PER_HASH).bit_length(), bool)
    is_sketched[_low_bits(hashes, len(is_sketched))] = True
    return SizePartition(
        width=width,
        item_ids=item_ids,
        sizes=sizes,
        starts=starts,
        shingles=shingles,
        least_shared=min_shared,
        least_hits=min_hits,
        sketch_hashes=hashes[order],
        sketch_items=lengths_to_row_indices(sketch_sizes)[order],
        is_sketched=is_sketched,
    )


def _candidates(
    partition: SizePartition, hashes: np.ndarray, counts: np.ndarray
) -> Iterator[tuple]:
    """Yield (text index, shingle hashes, candidate items) for each text with enough sketch hits on any item."""
    sketch_hashes = partition["sketch_hashes"]
    is_sketched = partition["is_sketched"]
    probes = np.flatnonzero(
        (hashes <= sketch_hashes[-1]) & is_sketched[_low_bits(hashes, len(is_sketched))]
    )
    hits = probes[_isin_sorted(sketch_hashes, hashes[probes])]
    offsets = lengths_to_offsets(counts)
    hit_offsets = np.searchsorted(hits, offsets)
    may_match = (np.diff(hit_offsets) >= partition["least_hits"].min()) & (
        counts >= partition["least_shared"].min()
    )
    for text_idx in np.flatnonzero(may_match):
        hit_hashes = np.unique(
            hashes[hits[hit_offsets[text_idx] : hit_offsets[text_idx + 1]]]
        )
        starts = np.searchsorted(sketch_hashes, hit_hashes)
        ends = np.searchsorted(sketch_hashes, hit_hashes, side="right")
        item_indices, n_hits = np.unique(
            partition["sketch_items"][concat_ranges(starts, ends - starts)],
            return_counts=True,
        )
        if len(
            candidates := item_indices[n_hits >= partition["least_hits"][item_indices]]
        ):
            yield text_idx, hashes[
                offsets[text_idx] : offsets[text_idx + 1]
            ], candidates


def _iter_verified_matches(
    partition: SizePartition, item_indices: np.ndarray, hashes: np.ndarray
) -> Iterator[tuple]:
    sizes = partition["sizes"][item_indices]
    item_shingles = partition["shingles"][
        concat_ranges(partition["starts"][item_indices], sizes)
    ]
    n_shared = row_sums(_isin_sorted(np.sort(hashes), item_shingles), sizes)
    for match_idx in np.flatnonzero(
        n_shared >= partition["least_shared"][item_indices]
    ):
        yield partition["item_ids"][item_indices[match_idx]], n_shared[
            match_idx
        ], sizes[match_idx]


def _isin_sorted(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    return (
        sorted_values.take(np.searchsorted(sorted_values, queries), mode="clip")
        == queries
    )


def _low_bits(hashes: np.ndarray, power_of_two: int) -> np.ndarray:
    return hashes.view(np.int64) & (power_of_two - 1)
