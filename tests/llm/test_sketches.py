from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    make_edge_case_rows,
    generate_text,
    create_texts_df,
    normalize_rows,
    with_conflicting_columns,
    split_words,
)
from tillhouse.llm.sketches import (
    as_hex,
    containment,
    fingerprint_documents,
    merge_sketches,
    jaccard_similarity,
    sketch,
)


def shingles(text: str | None) -> set[tuple]:
    words = split_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def create_sketch_pairs_df(spark, pairs, fraction: float):
    texts_df = spark.createDataFrame(pairs, "one string, other string")
    return texts_df.select(
        *(sketch(name, fraction).alias(name) for name in texts_df.columns)
    )


def test_sketch_keeps_shingle_hashes_below_threshold_or_falls_back_to_minimum(spark):
    rows = make_edge_case_rows(
        generate_text(1, 200_000), "a b c d e " * 50, generate_text(2, 300)
    )
    docs = fingerprint_documents(with_conflicting_columns(create_texts_df(spark, rows)))
    actual = fingerprint_documents(docs, into="every", fraction=1).collect()
    assert normalize_rows((row.doc_id, row.text) for row in actual) == normalize_rows(
        rows
    )
    for row in actual:
        assert len(row.every) == len(shingles(row.text)) and row.every == sorted(
            set(row.every)
        )
        assert row.sketch == (
            [value for value in row.every if value < 2**60] or row.every[:1]
        )


def test_sketch_ignores_case_whitespace_and_adjacent_rows(spark):
    texts = ["Two words", generate_text(1, 30), "two\n WORDS", "", "two words"]
    actual = (
        create_texts_df(spark, enumerate(texts))
        .coalesce(1)
        .select(as_hex(sketch("text")))
        .collect()
    )
    assert (
        actual[0] == actual[2] == actual[4]
        and len(actual[0][0]) == 16
        and actual[3] == ("",)
    )


def test_estimates_containment_for_documents_of_very_different_lengths(spark):
    book = generate_text(1, 100_000)
    passage = " ".join(book.split()[70_000:70_800])
    pairs = [
        (passage, book),
        (passage + " " + generate_text(2, 800), book),
        (generate_text(3, 800), book),
        (book, passage),
    ]
    estimates_df = create_sketch_pairs_df(spark, pairs, 1 / 8).select(
        containment("one", "other"), jaccard_similarity("one", "other")
    )
    for (containment_estimate, jaccard_estimate), (left, right) in zip(
        estimates_df.collect(), (map(shingles, pair) for pair in pairs)
    ):
        assert containment_estimate == pytest.approx(
            len(left & right) / len(left), rel=0.25, abs=0.002
        )
        assert jaccard_estimate == pytest.approx(
            len(left & right) / len(left | right), abs=0.002
        )
    assert estimates_df.first()[0] == 1


def test_merged_sketch_equals_sketch_of_union(spark):
    pairs = [
        (generate_text(1, 500), generate_text(2, 90)),
        ("short", "tiny"),
        ("short", generate_text(3, 200)),
        (None, "short"),
        ("", None),
    ]
    full_sketches = create_sketch_pairs_df(spark, pairs, 1).collect()
    merged_sketches = (
        create_sketch_pairs_df(spark, pairs, 1 / 8)
        .select(merge_sketches("one", "other"))
        .collect()
    )
    for (actual,), (left, right) in zip(merged_sketches, full_sketches):
        union = sorted({*left, *right})
        assert actual == ([value for value in union if value < 2**60] or union[:1])


def test_empty_and_null_sketches(spark):
    pairs_df = create_sketch_pairs_df(
        spark, [("", None), ("", "word"), ("word", "")], 1 / 8
    )
    null_sketch = F.lit(None).cast("array<long>")
    actual = pairs_df.select(
        containment("one", "other"),
        jaccard_similarity("one", "other"),
        containment("one", null_sketch),
    ).collect()
    assert actual == [(1, 1, None), (0, 0, None), (0, 0, None)]
    assert fingerprint_documents(create_texts_df(spark, [])).collect() == []
