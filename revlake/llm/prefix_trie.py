"""Build a trie of shared conversation prefixes to measure the savings from prefix caching or packing.

Texts are hashed to *turn ids* on the map side. Each conversation is then split into *blocks* with a fixed number of
positional columns, and ``ROLLUP`` over those columns aggregates all prefixes at once; ``grouping_id`` gives the prefix
length. Each later block is keyed by the node where the previous block ends. A node's key is the XOR of its block
hashes, so one running XOR yields the keys of all blocks, and a single ``ROLLUP`` handles conversations of any length.

Subtree totals need no iterative traversal either. Each node is owned by its member with the smallest id, and the nodes
that a conversation owns form a *chain* down to its end. A node's subtree consists of the rest of its own chain plus the
full chains of its other members. The former is a running sum, and the latter one more ``ROLLUP``. Both aggregate before
the shuffle, so a hot key, such as a first turn shared by most conversations, costs one row per task.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat_ws,
    conv,
    count,
    floor,
    get,
    greatest,
    grouping_id,
    least,
    length,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from revlake.functions.text import byte_count, digest, sha256_hex
from revlake.plans.joins import KeyFilter
from revlake.plans.listings import compute_listing_digests
from revlake.plans.salting import look_up
from revlake.plans.timeline import (
    along_timelines,
    next_row,
    row_number,
    running_count,
    running_sum,
    running_xor,
)
from revlake.session import materialize

BLOCK_TURNS = 8

_ID_BYTES = 16
# A node key consists of two integers, each with this many hex digits.
_KEY_HALVES, _HALF_DIGITS = ("high", "low"), 15
_EMPTY_DIGEST = hashlib.sha256().hexdigest()

_along_timelines_without_merge = partial(
    along_timelines, merge=lambda rows, position: rows
)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one *node* per distinct prefix of turns. Its *members* are the conversations with that prefix."""

    nodes: DataFrame
    """One row per ``node``: its smallest member ``conv_id``, ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, and two subtree totals: ``n_leaves`` and ``saved_tokens``, the sum of each node's last turn size
    times ``n_convs - 1``."""
    ends: DataFrame
    """One row per ``conv_id``, with the ``node`` where the conversation ends."""

    @classmethod
    def build(cls, turns: DataFrame, size: Column | None = None) -> PrefixTrie:
        """Build the trie from the conversations in ``turns``. See :func:`turn_sequences` for input handling."""
        return cls.of_sequences(turn_sequences(turns, size))

    @classmethod
    def of_sequences(
        cls, sequences: DataFrame, conv_ids: DataFrame | None = None
    ) -> PrefixTrie:
        """Build the trie from :func:`turn_sequences` output. Extra ``conv_ids`` are added as empty conversations.

        The root has depth 0, no text and no parent. With no conversations, the trie has no nodes, not even a root.
        """
        blocks = materialize(_split_into_blocks(sequences, conv_ids))
        chains = materialize(_compute_chain_totals(blocks))
        chain_heads = chains.filter(col("is_top") & (col("depth") > 0))
        owners = chains.filter("n_convs > 1").select(
            col("node").alias("parent"), col("conv_id").alias("owner")
        )
        partial_stats = [
            chains.withColumn("owner", when(~col("is_top"), col("conv_id"))).drop(
                "parent", "is_top"
            ),
            look_up(
                chain_heads.select("node", "parent"),
                owners,
                ["parent"],
                spread_by=["node"],
            ).drop("parent"),
            chain_heads.select(col("parent").alias("node"), lit(1).alias("n_children")),
            _compute_descendant_totals(blocks, chain_heads),
        ]
        nodes = (
            reduce(
                partial(DataFrame.unionByName, allowMissingColumns=True), partial_stats
            )
            .groupBy("node")
            .agg(
                *(F.max(name).alias(name) for name in ("conv_id", "depth")),
                F.max("owner").alias("parent_conv_id"),
                *(
                    F.sum(name).alias(name)
                    for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")
                ),
            )
        )
        return cls(
            nodes,
            blocks.filter("NOT continues").select(
                "conv_id", _node_key(col("turn_ids")).alias("node")
            ),
        )

    def with_end_digests(self) -> DataFrame:
        """Return ``nodes`` with ``ends_sha256``, a hash of the ascending, comma-separated ids that end at each node."""
        digests = compute_listing_digests(
            self.ends,
            ["node"],
            ["conv_id"],
            ",",
            ends_sha256=col("conv_id").cast("string"),
        )
        return self.nodes.join(digests, "node", "left").fillna(
            {"ends_sha256": _EMPTY_DIGEST}
        )


def turn_sequences(turns: DataFrame, size: Column | None = None) -> DataFrame:
    """Return each turn's ``conv_id``, 1-based ``position``, and a ``turn_id`` derived from its ``role`` and ``text``.

    Turns are ordered by ``turn`` (nulls first), then by role and text. A null role or text is treated as empty. Every
    row counts as a turn, including duplicates. Texts and conversations may have any length. ``size`` measures a turn,
    e.g. in tokens, and defaults to the text's UTF-8 byte length; it must depend only on role and text. Rows with a
    null ``conv_id`` and extra columns are ignored.
    """
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    size = byte_count(text) if size is None else coalesce(size.cast("long"), lit(0))
    normalized = turns.dropna(subset="conv_id").select(
        col("conv_id").cast("long"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        size.alias("size"),
    )
    # The text is only needed as a tie-breaker between turns with the same turn number.
    ties = KeyFilter(
        normalized.groupBy("conv_id", "turn").count().filter(col("count") > 1),
        ["conv_id", "turn"],
    )
    turn_hash = substring(
        digest(concat_ws(":", length("role"), "role", "text")), 1, _ID_BYTES
    )
    # Checkpoint so that the ids that distinguish duplicate rows stay stable across recomputation.
    hashed_turns = materialize(
        ties.flagged(normalized, "may_tie").select(
            "conv_id",
            "turn",
            *(when(col("may_tie"), col(name)).alias(name) for name in ("role", "text")),
            monotonically_increasing_id().alias("row_no"),
            struct(turn_hash.alias("hash"), "size").alias("turn_id"),
        )
    )
    numbered = _along_timelines_without_merge(
        hashed_turns,
        ["conv_id"],
        ["turn", "role", "text", "row_no"],
        position=row_number(),
    )
    return numbered.select("conv_id", "position", "turn_id")


def _split_into_blocks(sequences: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Group each conversation's ``turn_ids`` by ``block``, with the ``prior`` node's key and a ``continues`` flag."""
    if conv_ids is not None:
        sequences = sequences.unionByName(
            conv_ids.select("conv_id").dropna(), allowMissingColumns=True
        )
    position = col("position")
    sorted_turns = sort_array(
        collect_list(when(position.isNotNull(), struct(position, "turn_id")))
    )
    block = coalesce(floor((position - 1) / BLOCK_TURNS), lit(0))
    blocks = sequences.groupBy("conv_id", block.alias("block")).agg(
        sorted_turns["turn_id"].alias("turn_ids")
    )
    hashed = materialize(blocks.withColumns(_hash_halves(col("turn_ids"))))
    running_xors = {f"{half}_so_far": running_xor(half) for half in _KEY_HALVES}
    prior_key = struct(
        *(
            col(f"{half}_so_far").bitwiseXOR(col(half)).alias(half)
            for half in _KEY_HALVES
        )
    )
    return _along_timelines_without_merge(
        hashed, ["conv_id"], ["block"], later=next_row("block"), **running_xors
    ).select(
        "conv_id",
        "block",
        "turn_ids",
        prior_key.alias("prior"),
        col("later").isNotNull().alias("continues"),
    )


def _aggregate_by_node(blocks: DataFrame, **aggregates: Column) -> DataFrame:
    """Aggregate the blocks that reach each ``node``, and add its ``depth``, ``parent`` and last turn's ``size``."""
    turn_cols = [f"turn_{i}" for i in range(BLOCK_TURNS)]
    wide = blocks.withColumns(
        {name: get("turn_ids", i) for i, name in enumerate(turn_cols)}
    )
    n_turns = BLOCK_TURNS - bit_count(grouping_id())
    prefixes = wide.withColumn("start", struct("block", "prior")).rollup(
        "start", *turn_cols
    )
    prefixes = prefixes.agg(
        n_turns.alias("n_turns"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )

    # Drop prefixes that run past a conversation's end (a null that ROLLUP did not produce), and the empty prefix of
    # each later block, which duplicates its prior node.
    turn_ids = col("turn_ids")
    n_turns = col("n_turns")
    is_node = (array_size(turn_ids) == n_turns) & ((n_turns > 0) | (col("block") == 0))
    return (
        prefixes.select(
            "start.*",
            n_turns,
            array_compact(array(*turn_cols)).alias("turn_ids"),
            *aggregates,
        )
        .filter(is_node)
        .select(
            _node_key(turn_ids).alias("node"),
            (col("block") * BLOCK_TURNS + n_turns).alias("depth"),
            when(
                n_turns > 0,
                _node_key(F.slice(turn_ids, 1, greatest(n_turns - 1, lit(0)))),
            ).alias("parent"),
            coalesce(get(turn_ids, n_turns - 1)["size"], lit(0)).alias("size"),
            *aggregates,
        )
    )


def _compute_chain_totals(blocks: DataFrame) -> DataFrame:
    """Return every node with its totals over the rest of its chain. ``is_top`` flags the head of each chain."""
    max_depth = (
        col("block") * BLOCK_TURNS
        + array_size("turn_ids")
        + col("continues").cast("int")
    )
    nodes = _aggregate_by_node(
        blocks, conv_id=F.min("conv_id"), n_convs=count("*"), reach=F.max(max_depth)
    )
    nodes = nodes.withColumns(
        {"saved": (col("n_convs") - 1) * col("size"), "height": -col("depth")}
    )
    bottom_up_totals = _along_timelines_without_merge(
        materialize(nodes),
        ["conv_id"],
        ["height"],
        saved_tokens=running_sum("saved"),
        n_leaves=running_count(col("reach") == col("depth")),
        number=row_number(),
        above=next_row("depth"),
    )
    return bottom_up_totals.select(
        *("node", "parent", "conv_id", "depth", "n_convs", "n_leaves", "saved_tokens"),
        (col("number") > 1).cast("int").alias("n_children"),
        col("above").isNull().alias("is_top"),
    )


def _compute_descendant_totals(blocks: DataFrame, chain_heads: DataFrame) -> DataFrame:
    """Sum the totals of the chains that start below each node. A chain contributes to every ancestor of its head."""
    total_cols = ("n_leaves", "saved_tokens")
    paths = look_up(
        blocks,
        chain_heads.select("conv_id", "depth", *total_cols),
        ["conv_id"],
        spread_by=["block"],
    )
    n_shared = least(col("depth") - 1 - col("block") * BLOCK_TURNS, lit(BLOCK_TURNS))
    shared_prefixes = paths.filter(n_shared >= 0).withColumn(
        "turn_ids", F.slice("turn_ids", 1, n_shared.cast("int"))
    )
    return _aggregate_by_node(
        shared_prefixes, **{name: F.sum(name) for name in total_cols}
    ).select("node", *total_cols)


def _node_key(turn_ids: Column) -> Column:
    """Return the key of the node reached from the ``prior`` node by the leading ``turn_ids`` of a ``block``."""
    halves = _hash_halves(turn_ids)
    return struct(
        *(
            col("prior")[half].bitwiseXOR(bits).alias(half)
            for half, bits in halves.items()
        )
    )


def _hash_halves(turn_ids: Column) -> dict[str, Column]:
    """Hash the turns and their ``block`` number into two 60-bit halves. Both are zero if there are no turns."""
    hex_digest = sha256_hex(
        concat_ws(":", "block", transform(turn_ids["hash"], lambda turn: F.hex(turn)))
    )
    digits = (
        substring(hex_digest, 1 + i * _HALF_DIGITS, _HALF_DIGITS)
        for i in range(len(_KEY_HALVES))
    )
    values = (
        when(array_size(turn_ids) > 0, conv(half, 16, 10).cast("long")).otherwise(0)
        for half in digits
    )
    return dict(zip(_KEY_HALVES, values))
