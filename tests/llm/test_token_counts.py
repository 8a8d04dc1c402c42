from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    executed_plan,
    make_edge_case_rows,
    generate_text,
    create_texts_df,
    tokenizer_path,
    normalize_rows,
    with_conflicting_columns,
)
from tillhouse.llm import queries, token_counts
from tillhouse.llm.token_counts import TokenCounter, count_tokens

EDGE_CASE_FRAGMENTS = [
    " ",
    "   ",
    " " * 17,
    "▁",
    "\n",
    "\r",
    "\t",
    "the",
    "a",
    "ing",
    "<s>",
    "<0x0A>",
    "é",
    "語",
    "🦊",
    "1",
    ");",
]


@pytest.fixture(scope="module")
def counter() -> TokenCounter:
    return TokenCounter.from_file(tokenizer_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model"))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_counts_match_sentencepiece(counter, library, texts):
    assert counter.count(pa.array(texts)).tolist() == [
        len(library.encode(text)) for text in texts
    ]


def test_bpe_merges_run_only_on_distinct_out_of_vocabulary_words(
    counter, library, monkeypatch
):
    merged_words = []
    original_merged_lengths = token_counts._merged_lengths
    monkeypatch.setattr(
        token_counts,
        "_merged_lengths",
        lambda model, words: merged_words.extend(words)
        or original_merged_lengths(model, words),
    )
    text = "the house of the zxqvort and the zxqvort"
    assert counter.count(pa.array([text])).tolist() == [len(library.encode(text))]
    assert merged_words == [" zxqvort"]


def test_counts_edge_case_rows_without_truncation_or_shuffle(spark, counter, library):
    rows = make_edge_case_rows(
        generate_text(1, 60_000), "x" * 30_000, "one two three", "one two three four"
    )
    counts_df = count_tokens(
        with_conflicting_columns(create_texts_df(spark, rows)), counter, limit=3
    )
    sizes = [
        (doc_id, len((text or "").encode()), len(library.encode(text or "")))
        for doc_id, text in rows
    ]
    actual = counts_df.select(
        "doc_id", "n_bytes", "n_tokens", "over_limit", "score"
    ).collect()
    assert normalize_rows(actual) == normalize_rows(
        (*size, size[2] > 3, "mine") for size in sizes
    )
    plan = executed_plan(counts_df)
    assert "Exchange" not in plan and plan.count("counted(") == 1


def test_empty_input_returns_no_rows(spark, counter):
    assert count_tokens(create_texts_df(spark, []), counter).collect() == []


def test_counts_match_sentencepiece_on_sample_documents(spark, small_dir, library):
    docs = queries.read_table(spark, small_dir, "documents").collect()
    sizes = [
        (doc.doc_id, len(doc.text.encode()), len(library.encode(doc.text)))
        for doc in docs
    ]
    actual = queries.token_counts(spark, small_dir).collect()
    assert normalize_rows(actual) == normalize_rows(
        (*size, size[2] > 4096) for size in sizes
    )
