"""Small test corpora and brute-force reference implementations for the operators. All texts are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  Words ",
    "  leading and trailing  ",
    "ÉCOLE école Straße İstanbul",
    "日本語のテキスト。空白なし。\n次の行",
    "emoji 😀👩‍👩‍👧 and other spaces\u0085here",
    "it's we'll THEY'RE <|endoftext|> <s> </s> <unk> <0x0A> ▁marked▁ ▁",
    "nul\x00 and � and ﻿",
    "12345 67.89 -- !!! \n\n\n",
]
# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key row digest fingerprint token_ids n_tokens score language spans size plan facts group weight target copies "
    "sketch point cell unit sha1 payload"
).split() + ["odd.`name"]


def generate_text(
    seed: int,
    num_words: int,
    syllables: Sequence[str] = ("ta", "ri", "mon", "el", "su", "ka", "dor", "in"),
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def create_texts_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def make_edge_case_rows(*extra_texts: str) -> list[tuple[int | None, str | None]]:
    """Return rows for the edge-case and extra texts, followed by a duplicate row, a duplicate ID and two null IDs."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, *extra_texts]))
    return [
        *rows,
        rows[-1],
        (0, "another text under a taken id"),
        (None, rows[-1][1]),
        (None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *(f"'mine' AS `{name.replace('`', '``')}`" for name in CONFLICTING_COLUMNS)
    )


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def normalize_rows(rows: Iterable) -> list[str]:
    return sorted(repr(tuple(row)) for row in rows)


def reference_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
