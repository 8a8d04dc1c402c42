from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    make_edge_case_rows,
    generate_text,
    create_texts_df,
    normalize_rows,
    with_conflicting_columns,
    split_words,
)
from tillhouse.llm import bloom, queries
from tillhouse.llm.ngram_model import train_ngram_model
from tillhouse.llm.scoring import score_documents

TRAINING_ROWS = make_edge_case_rows(
    "the same word " * 3000, *(generate_text(seed, 300) for seed in range(20))
)
SCORING_ROWS = make_edge_case_rows(
    generate_text(3, 300),
    "wholly unseen words",
    generate_text(99, 40_000),
    generate_text(98, 20),
)


def ngrams(text: str | None, length: int) -> list[tuple]:
    tokens = ["begin", *split_words(text), "end"]
    return [
        (length, *tokens[max(end - length, 0) : end])
        for end in range(2, len(tokens) + 1)
    ]


def quantise_count(count: int) -> float:
    return count and (3 * 2 ** (count.bit_length() - 1) - 1) / 2


def reference_scores(training_rows: list, rows: list, order: int) -> list[tuple]:
    counts = Counter(
        ngram
        for _, text in training_rows
        for length in range(1, order + 1)
        for ngram in ngrams(text, length)
    )
    denominator = sum(count + 1 for ngram, count in counts.items() if ngram[0] == 1) + 1

    def score_text(text: str | None) -> tuple:
        counts_by_order = [
            [counts[ngram] for ngram in ngrams(text, length)]
            for length in range(1, order + 1)
        ]
        probs = [
            (quantise_count(count) + 1) / denominator for count in counts_by_order[0]
        ]
        for lower_order, higher_order in zip(counts_by_order, counts_by_order[1:]):
            for i, context_count in enumerate(
                map(quantise_count, [len(training_rows), *lower_order[:-1]])
            ):
                weight = 0.5 * context_count / (context_count + 100)
                probs[i] = (
                    weight * quantise_count(higher_order[i]) / (context_count or 1)
                    + (1 - weight) * probs[i]
                )
        base_score = sum(
            math.log10((count + 1) / denominator) for count in counts_by_order[0]
        )
        return (
            len(probs),
            sum(map(bool, counts_by_order[0])),
            base_score,
            sum(map(math.log10, probs)),
        )

    return [(doc_id, *score_text(text)) for doc_id, text in rows]


def to_sorted_matrix(rows) -> np.ndarray:
    return np.array(
        sorted((-1 if row[0] is None else row[0], *row[1:]) for row in rows)
    )


@pytest.mark.parametrize(("bits", "most_errors"), [(8, 0.04), (16, 0.007)])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(bits, most_errors):
    inserted_keys, absent_keys = np.random.default_rng(1).integers(
        0, 2**64, (2, 100_000), np.uint64
    )
    bloom.add(
        bloom_filter := np.zeros(
            bloom.filter_size_in_words(len(inserted_keys), bits), np.uint64
        ),
        inserted_keys,
    )
    assert (
        bloom.contains(bloom_filter, inserted_keys).all()
        and bloom.contains(bloom_filter, absent_keys).mean() < most_errors
    )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_quantised_reference_with_large_bloom_filter(spark, order):
    training_df = with_conflicting_columns(create_texts_df(spark, TRAINING_ROWS))
    model = train_ngram_model(
        training_df, order=order, bits_per_entry=4096, text_bytes_per_shard=20_000
    )
    actual = score_documents(
        with_conflicting_columns(create_texts_df(spark, SCORING_ROWS)), model
    ).collect()
    assert to_sorted_matrix(actual) == pytest.approx(
        to_sorted_matrix(reference_scores(TRAINING_ROWS, SCORING_ROWS, order))
    )


def test_broadcast_limits_do_not_change_scores(many_partitions):
    model = train_ngram_model(
        create_texts_df(many_partitions, TRAINING_ROWS), text_bytes_per_shard=5_000
    )
    docs = create_texts_df(many_partitions, SCORING_ROWS)
    broadcast_scores = to_sorted_matrix(score_documents(docs, model).collect())
    join_scores = to_sorted_matrix(
        score_documents(
            docs, model, max_broadcast_bytes=0, max_broadcast_words=10
        ).collect()
    )
    assert join_scores == pytest.approx(broadcast_scores, rel=1e-12)
    assert broadcast_scores.sum(axis=0) == pytest.approx(
        to_sorted_matrix(reference_scores(TRAINING_ROWS, SCORING_ROWS, 2)).sum(axis=0),
        0.01,
    )


@pytest.mark.parametrize(("order", "shard_bytes"), [(1, 10**6), (3, 10**6), (2, 2)])
def test_batched_lookups_match_broadcast_with_replicated_or_empty_shards(
    many_partitions, order, shard_bytes
):
    training_df = create_texts_df(
        many_partitions, [(1, "same " * 40), (2, generate_text(98, 20))]
    )
    model = train_ngram_model(
        training_df, order=order, text_bytes_per_shard=shard_bytes
    )
    docs = with_conflicting_columns(create_texts_df(many_partitions, SCORING_ROWS))
    sharded_scores = score_documents(
        docs, model, max_broadcast_bytes=0, portion_bytes=10_000
    ).collect()
    assert normalize_rows(sharded_scores) == normalize_rows(
        score_documents(docs, model).collect()
    )


def test_probes_are_shuffled_per_shard_not_per_token(spark, shuffled_rows):
    docs = create_texts_df(
        spark, [(doc_id, generate_text(doc_id, 5_000)) for doc_id in range(20)]
    )
    model = train_ngram_model(docs, text_bytes_per_shard=100_000)
    assert (
        shuffled_rows(
            spark, lambda: score_documents(docs, model, max_broadcast_bytes=0).collect()
        )
        < 500
    )


def test_bloom_filter_grows_with_corpus_and_scores_depend_on_word_order(spark):
    words = generate_text(1, 40).split()
    training_rows = [
        (doc_id, " ".join(words) + " " + generate_text(doc_id, 30))
        for doc_id in range(300)
    ]
    small_model, large_model = (
        train_ngram_model(create_texts_df(spark, rows))
        for rows in (training_rows[:60], training_rows)
    )
    assert large_model.filter_bytes > 2.5 * small_model.filter_bytes
    docs = create_texts_df(
        spark,
        enumerate(
            [" ".join(words), " ".join(random.Random(1).sample(words, len(words)))]
        ),
    )
    ordered, shuffled = sorted(score_documents(docs, large_model).collect())
    assert (
        ordered.base_score == pytest.approx(shuffled.base_score)
        and ordered.score > shuffled.score + 20
    )


@pytest.mark.parametrize("limit", [-1, 10**6])
def test_empty_tables(spark, limit):
    empty_df = create_texts_df(spark, [])
    single_doc_df = create_texts_df(spark, [(1, "two words")])
    assert score_documents(
        single_doc_df, train_ngram_model(empty_df), max_broadcast_bytes=limit
    ).collect() == [(1, 3, 0, 0.0, 0.0)]
    assert (
        score_documents(
            empty_df, train_ngram_model(single_doc_df), max_broadcast_bytes=limit
        ).collect()
        == []
    )


def test_model_outperforms_exact_baseline_on_held_out_sample_documents(
    spark, medium_dir
):
    docs = (
        queries.read_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    training_rows = [doc for doc in docs if zlib.crc32(b"%d" % doc.doc_id) % 7 != 2]
    actual = queries.ngram_scores(spark, medium_dir).collect()
    baseline = to_sorted_matrix(
        (row.doc_id, row.n_tokens, row.n_known, row.base_score) for row in actual
    )
    assert baseline == pytest.approx(
        to_sorted_matrix(reference_scores(training_rows, docs, 1))[:, :4]
    )
    assert {row.train_tokens for row in actual} == {
        sum(row.n_tokens for row in actual if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0
