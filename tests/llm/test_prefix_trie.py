"""Tests for the prefix trie against a dict-based reference implementation. All turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from revlake.llm import PrefixTrie, prefix_trie, queries, turn_sequences
from revlake.llm.tables import read_table
from revlake.session import HOT_GROUP_ROWS_CONF
from tests.llm.support import (
    conversations,
    simulate_shuffle_loss,
    table,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows


def group_dialogues(rows):
    dialogues = defaultdict(list)
    for conv_id, turn_no, role, text in rows:
        dialogues[conv_id].append(
            (turn_no is not None, turn_no, role or "", text or "")
        )
    dialogues.pop(None, None)
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in dialogues.items()
    }


def reference_trie(dialogues):
    """Yield the expected node rows. Node IDs follow insertion order, so a child's ID is greater than its parent's."""
    node_ids, nodes = {}, []
    for conv_id, turns in sorted(dialogues.items()):
        node_id = None
        for depth, turn in enumerate([("", ""), *turns]):
            if (node_id, turn) not in node_ids:
                node_ids[node_id, turn] = len(nodes)
                nodes.append(
                    {
                        "parent": node_id,
                        "depth": depth,
                        "text": turn[1],
                        "members": [],
                        "ends": [],
                    }
                )
            node_id = node_ids[node_id, turn]
            nodes[node_id]["members"].append(conv_id)
        nodes[node_id]["ends"].append(str(conv_id))

    children = defaultdict(list)
    for node_id, node in reversed(list(enumerate(nodes))):
        members, child_stats = node["members"], children[node_id]
        n_leaves = sum(leaves for leaves, _ in child_stats) or 1
        saved_tokens = (len(members) - 1) * len(node["text"].encode()) + sum(
            tokens for _, tokens in child_stats
        )
        children[node["parent"]].append((n_leaves, saved_tokens))
        parent_conv_id = nodes[node["parent"]]["members"][0] if node["depth"] else None
        end_digest = hashlib.sha256(",".join(node["ends"]).encode()).hexdigest()
        yield members[0], node["depth"], parent_conv_id, len(members), len(
            child_stats
        ), n_leaves, saved_tokens, end_digest


def describe_trie(trie):
    return trie.with_end_digests().drop("node")


def test_small_trie_has_expected_nodes(spark):
    rows = [(conv_id, 0, "user", "hello") for conv_id in (7, 8, 9, 10)]
    rows += [(8, 1, "bot", "é"), (9, 1, "bot", "é"), (10, 1, "user", "é")]
    trie = PrefixTrie.build(conversations(spark, rows))
    expected = [
        (7, 0, None, 4, 1, 2, 17),
        (7, 1, 7, 4, 2, 2, 17),
        (8, 2, 7, 2, 0, 1, 2),
        (10, 2, 7, 1, 0, 1, 0),
    ]
    assert_same_rows(trie.nodes.drop("node"), expected)
    terminal_nodes = (
        trie.ends.toDF("member", "node")
        .join(trie.nodes, "node")
        .select("member", "conv_id", "depth")
    )
    assert_same_rows(terminal_nodes, [(7, 7, 1), (8, 8, 2), (9, 8, 2), (10, 10, 2)])
    assert (
        PrefixTrie.build(conversations(spark, rows), size=lit(1))
        .nodes.agg(F.max("saved_tokens"))
        .first()[0]
        == 4
    )


def test_query_matches_reference_trie(spark, sample_dir):
    rows = read_table(spark, sample_dir, "conversations").collect()
    assert_same_rows(
        queries.shared_prefixes(spark, sample_dir),
        reference_trie(group_dialogues(rows)),
    )


@pytest.mark.parametrize("block_turns", [1, 3, 8])
def test_handles_branch_and_terminal_nodes_at_every_block_offset_with_skew(
    spark, configure, monkeypatch, block_turns
):
    configure(
        {HOT_GROUP_ROWS_CONF: "80", "spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    )
    monkeypatch.setattr(prefix_trie, "BLOCK_TURNS", block_turns)
    rng = random.Random(block_turns)
    texts = [rng.choices("ab", k=30)]
    for _ in range(150):
        texts.append(
            rng.choice(texts)[: rng.randrange(1, 30)]
            + rng.choices("ab", k=rng.choice([0, 0, 1, 9]))
        )
    long_dialogue = rng.choices("ab", k=2_000)
    texts += [
        long_dialogue,
        long_dialogue[:1_200] + ["c"],
        [*"x" * 8, *"y" * 8, "z"],
        [*"y" * 8, *"x" * 8, "z"],
        *[["a"]] * 300,
    ]
    ids = rng.sample(range(-900, 900), len(texts))
    rows = [
        (conv_id, 3 * n, "user", text)
        for conv_id, turns in zip(ids, texts)
        for n, text in enumerate(turns)
    ]
    result = describe_trie(
        PrefixTrie.build(conversations(spark, rng.sample(rows, len(rows))))
    )
    simulate_shuffle_loss(spark)
    assert_same_rows(result, reference_trie(group_dialogues(rows)))


def test_handles_edge_case_turns_and_empty_conversations(spark, either_plan):
    long_text = "long é " * 200_000
    rows = [
        *[
            (1, 0, None, None),
            (2, 5, "", ""),
            (3, 0, "a:", "b"),
            (4, 0, "a", ":b"),
            (None, 0, "ann", "lost"),
        ],
        *[
            (5, 1, "ann", "x"),
            (5, None, "bo", "first"),
            (6, 0, "bo", "first"),
            *[(6, 1, "ann", "x")] * 20,
        ],
        *(
            (7, None, role, text)
            for role in ("é", "bo")
            for text in ("first", "\U0001f600", "～", "z", long_text)
        ),
        *[(8, 0, "bo", "first"), (8, 1, "bo", long_text)],
    ]
    turns = with_clashing_columns(
        conversations(spark, rows), "position", "turn_id", "size", "may_tie", "_word"
    )
    conv_ids = table(spark, "conv_id long", [(0,), (0,), (5,), (None,), (11,)])
    trie = PrefixTrie.of_sequences(turn_sequences(turns), conv_ids)
    assert_same_rows(
        describe_trie(trie), reference_trie(group_dialogues(rows) | {0: [], 11: []})
    )


def test_empty_input_returns_no_nodes(spark):
    assert describe_trie(PrefixTrie.build(conversations(spark, []))).collect() == []
