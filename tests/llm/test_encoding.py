from __future__ import annotations

import hashlib
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    make_edge_case_rows,
    generate_text,
    create_texts_df,
    tokenizer_path,
    normalize_rows,
    with_conflicting_columns,
)
from tillhouse.llm import encoding, queries
from tillhouse.llm.byte_bpe import ByteBpe

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "　",
    "\x1c",
    "'",
    "'s",
    "'ll",
    "a",
    "the",
    "é",
    "語",
    "😀",
    "1",
    "!",
]


@pytest.fixture(scope="module")
def tokenizer() -> ByteBpe:
    return queries.load_corpus_tokenizer()


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))


def reference_token_ids(reference_tokenizer: Tokenizer, text: str | None) -> list[int]:
    return reference_tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=600, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*EDGE_CASE_FRAGMENTS, "<|endoftext|>", "�"]), max_size=90
    ),
    st.sets(st.integers(0, 200)),
)
def test_joined_chunks_match_full_text_encoding_for_any_split(
    tokenizer, library, fragments, split_offsets
):
    text = "".join(fragments)
    bounds = [0, *sorted(split_offsets), None]
    encoded_chunks = [
        tokenizer.encode(text[start:end]) for start, end in zip(bounds, bounds[1:])
    ]
    assert tokenizer.join(encoded_chunks) == reference_token_ids(library, text)


def test_both_bpe_backends_classify_characters_identically(tokenizer, library):
    assert tokenizer.merges_by_rank
    code_points = [
        code_point for code_point in range(0x34000) if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        "".join(
            f"{chr(code_point)}'s " for code_point in code_points[start : start + 4096]
        )
        for start in range(0, len(code_points), 4096)
    ]
    assert [tokenizer.encode(text) for text in texts] == [
        reference_token_ids(library, text) for text in texts
    ]


def test_encodes_over_a_million_consecutive_spaces(tokenizer):
    assert tokenizer.encode(" " * 1_100_000 + "x") == tokenizer.encode(
        " "
    ) * 1_099_999 + tokenizer.encode(" x")


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.from_file(tokenizer_path("word_bpe_49k.json"))


def test_chunk_boundaries_are_content_defined():
    passage = generate_text(1, 3000, ("é", "語", "ta", "ri", "mon"))
    texts = [passage, "", "A new opening. " + passage]
    chunks, text_indices = encoding.split_into_chunks(pa.array(texts), 128)
    chunks_by_text = [
        [chunk.decode() for chunk in chunks.filter(text_indices == i).to_pylist()]
        for i in range(3)
    ]
    assert ["".join(text_chunks) for text_chunks in chunks_by_text] == texts
    assert (
        len(chunks_by_text[0]) > 50
        and len(set(chunks_by_text[0]) - set(chunks_by_text[2])) <= 2
    )


@pytest.mark.parametrize("max_filter_bytes", [8, 1 << 20])
def test_token_ids_match_reference_even_with_saturated_filter(
    spark, tokenizer, library, max_filter_bytes
):
    shared_text = generate_text(1, 400)
    unspaced_text = generate_text(2, 30_000).replace(" ", "")
    rows = make_edge_case_rows(
        unspaced_text,
        unspaced_text + " end",
        "a" * 50_000,
        generate_text(3, 50) + shared_text,
        shared_text + generate_text(4, 90),
        shared_text,
    )
    docs = with_conflicting_columns(create_texts_df(spark, rows))
    actual = encoding.encode(
        docs, tokenizer, chunk_bytes=64, max_filter_bytes=max_filter_bytes
    ).collect()
    assert normalize_rows(actual) == normalize_rows(
        (doc_id, reference_token_ids(library, text)) for doc_id, text in rows
    )


def test_duplicate_chunks_are_encoded_once(spark, tokenizer, monkeypatch):
    encoded_chars = spark.sparkContext.accumulator(0)
    text = generate_text(5, 3000)

    def encode_chunks_spy(batches, vocabulary):
        for batch in batches:
            encoded_chars.add(sum(map(len, batch["text"].to_pylist())))
            yield from encoding._encode_chunks([batch], vocabulary)

    monkeypatch.setattr(encoding, "_encode_chunks", encode_chunks_spy)
    actual = encoding.encode(
        create_texts_df(spark, enumerate([text] * 40)), tokenizer
    ).collect()
    assert [row.token_ids for row in actual] == [tokenizer.encode(text)] * 40
    assert encoded_chars.value == len(text)


def test_decode_matches_reference_for_truncated_utf8_and_unknown_ids(
    spark, tokenizer, library
):
    token_id_lists = [
        [],
        [50256, 15496],
        reference_token_ids(library, "日本語😀")[:-1],
        [15496, 99_999, 995],
    ]
    df = spark.createDataFrame(
        [(ids,) for ids in [*token_id_lists, None, [None, 995, -5]]], "ids array<int>"
    ).coalesce(1)
    actual = [
        text for (text,) in df.select(encoding.decode("ids", tokenizer)).collect()
    ]
    assert actual == [
        *(library.decode(ids, skip_special_tokens=False) for ids in token_id_lists),
        "",
        " world",
    ]


def test_empty_input_returns_empty_output(spark, tokenizer):
    assert encoding.encode(create_texts_df(spark, []), tokenizer).collect() == []


def test_bpe_round_trip_on_sample_documents(spark, small_dir, library):
    def build_expected_row(doc) -> tuple:
        ids = reference_token_ids(library, doc.text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), doc.text.encode())
        )
        return doc.doc_id, len(ids), *digests

    docs = queries.read_table(spark, small_dir, "documents").collect()
    assert normalize_rows(
        queries.bpe_round_trip(spark, small_dir).collect()
    ) == normalize_rows(map(build_expected_row, docs))
