from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    generate_text,
    normalize_rows,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.session import materialize


@pytest.fixture(scope="module")
def stages(spark, small_dir) -> list[list]:
    """Return the input rows and each stage's output for the sample documents plus synthetic edge cases."""
    docs = queries.read_table(spark, small_dir, "documents").collect()
    english_text = " ".join(doc.text for doc in docs if doc.lang == "en")
    pii_text = (
        english_text[:500]
        + " write to ann@mail.example or call +44 20 7946 0958 "
        + generate_text(1, 5)
    )
    edge_cases = [
        (1001, None, "en", "src1", None),
        (1002, "", None, None, 0),
        (1003, "4711 ?!", "fr", "src2", 7),
    ]
    edge_cases += [
        (1004, english_text, None, None, None),
        (1005, english_text + " end", "en", "src3", 1),
        docs[0],
    ]
    edge_cases += [
        (1006, pii_text, "en", "rare", 1),
        (None, english_text[700:1200], None, "rare", None),
    ]
    stage_dfs = [
        with_conflicting_columns(
            spark.createDataFrame(docs + edge_cases, DOCUMENT_SCHEMA)
        )
    ]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], small_dir), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs]


def ids(rows: list) -> Counter:
    return Counter(row.doc_id for row in rows)


def test_language_filter_drops_only_undetermined_texts(stages):
    assert ids(stages[0]) - ids(stages[1]) == Counter([1001, 1002, 1003])


def test_deduplication_keeps_one_row_per_group(stages):
    before, after = stages[1:3]
    assert (
        len({row.text for row in after}) == len(after)
        and 1004 in ids(after)
        and 1005 not in ids(after)
    )
    assert len(after) >= len({row.text for row in before}) - 3


def test_redacts_pii_and_leaves_other_texts_unchanged(stages):
    before, after = ({row.doc_id: row for row in rows} for rows in stages[2:4])
    assert (
        before.keys() == after.keys()
        and "write to <EMAIL> or call <PHONE> " in after[1006].text
    )
    assert all(
        row.n_chars == len(row.text)
        for doc_id, row in after.items()
        if row.text != before[doc_id].text
    )
    assert all(
        after[doc_id] == row
        for doc_id, row in before.items()
        if not set(row.text) & set("@0123456789")
    )


def test_mix_downsamples_and_upsamples_whole_rows(stages):
    before, copies = stages[3], ids(stages[4])
    assert (
        set(stages[4]) < set(before)
        and copies[1006] == copies[None] == max(copies.values()) == 3
    )


def test_every_sampled_row_is_tokenized(stages):
    tokenizer = queries.load_corpus_tokenizer()
    decoded = normalize_rows(
        (row.doc_id, tokenizer.decode(row.token_ids)) for row in stages[5]
    )
    assert decoded == normalize_rows((row.doc_id, row.text) for row in stages[4])
    assert all(row.n_tokens == len(row.token_ids) for row in stages[5])


def test_all_stages_handle_empty_input(spark, tmp_path):
    spark.createDataFrame([], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
