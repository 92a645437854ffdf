"""Test chunked and batched tokenization against the tokenizer libraries' full-text encoding."""

from __future__ import annotations

import os
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from revlake.llm import count_tokens, queries
from revlake.llm.kernels import splicing
from revlake.llm.tables import read_table
from tests.llm.support import documents, get_physical_plan, prose, with_clashing_columns
from tests.support.compare import assert_same_rows

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
TEXT_FRAGMENTS = [
    *(
        "the",
        " the",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\xa0",
        "　",
        "\x1c",
        "'",
        "'ll",
        "'s",
        "l",
        "1",
        "2024",
        "!?",
    ),
    *(
        "<|endoftext|>",
        "<|endof",
        "|>",
        "<s>",
        "é",
        "é",
        "İ",
        "数据",
        "。",
        "\U0001fae0",
        "▁",
    ),
    *("a" * 70, " " * 70, "=" * 70),
]
TEXTS = st.integers().map(
    lambda seed: "".join(
        (rng := random.Random(seed)).choices(TEXT_FRAGMENTS, k=rng.randrange(250))
    )
)


def tokenizer_file(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def whole_encoder(name):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=str(tokenizer_file(name))).encode
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def chunk_encoder(name):
    return splicing.load_encoder(Path(name).suffix, tokenizer_file(name).read_bytes())


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@given(text=TEXTS, chunk_chars=st.integers(20, 300), overlap_chars=st.integers(1, 120))
@settings(deadline=None)
def test_chunked_encoding_matches_full_text_encoding(
    name, text, chunk_chars, overlap_chars
):
    chunks = splicing.encode_in_chunks(
        text, chunk_encoder(name), chunk_chars, overlap_chars
    )
    assert [token for chunk in chunks for token in chunk] == whole_encoder(name)(text)


@given(st.lists(TEXTS | st.text(), max_size=4))
@settings(deadline=None)
def test_batched_counts_of_short_texts_match_individual_counts(texts):
    counts = chunk_encoder(TOKENIZER_FILES[0]).count(pa.array(texts, pa.string()))
    assert counts.tolist() == [
        len(whole_encoder(TOKENIZER_FILES[0])(text)) for text in texts
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_overlap_expands_for_long_word_then_resets(name):
    text = f"{prose(random.Random(1), 500)} {'ab' * 2_000} {prose(random.Random(2), 2_000)}"
    chunks = list(splicing.encode_in_chunks(text, chunk_encoder(name), 400, 100))
    assert sum(chunks, []) == whole_encoder(name)(text)
    assert max(map(len, chunks)) > 1_000 and max(map(len, chunks[-10:])) < 400


def test_token_counts_query_matches_tokenizer_in_single_pass(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents").collect()
    counts = [
        (
            doc.doc_id,
            len(doc.text.encode()),
            len(whole_encoder(TOKENIZER_FILES[0])(doc.text)),
        )
        for doc in docs
    ]
    result_df = queries.token_counts(spark, sample_dir)
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("ArrowEvalPython") == 1
    )
    assert_same_rows(result_df, [(*row, row[-1] > 1024) for row in counts])


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_handles_edge_case_rows(spark, name):
    long_text = prose(random.Random(3), 30_000)
    rows = [
        (1, None),
        (2, ""),
        (None, " "),
        *[(3, "a <|endoftext|> é")] * 2,
        (4, long_text),
        (5, "数据" * 20_000),
    ]
    docs_df = with_clashing_columns(documents(spark, rows), "n_tokens").coalesce(2)
    expected = [
        (doc_id, len((text or "").encode()), len(whole_encoder(name)(text or "")))
        for doc_id, text in rows
    ]
    assert_same_rows(
        count_tokens(docs_df, tokenizer_file(name)).select(
            "doc_id", "n_bytes", "n_tokens"
        ),
        expected,
    )
    assert count_tokens(documents(spark, []), tokenizer_file(name)).collect() == []
