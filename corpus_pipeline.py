"""Prepare training tokens from raw documents: language filtering, near-deduplication, redaction, mixing and encoding.

Each stage takes the Spark session, the previous stage's output, and the input table directory. Every stage except
the last preserves its input columns. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import encoding, language, mixing, pii, queries, simhash
from tillhouse.llm.columns import unique_column_name
from tillhouse.session import build_session, materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier and drop texts that are null, have no letters, or aren't mostly in a known language.

    Labelled and unlabelled documents are both classified by text. Without any labels, no language can be identified.
    """
    return language.filter_by_language(docs, queries.train_corpus_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster. Texts with no words form a single cluster."""
    return simhash.drop_near_duplicates(
        docs, shingle_words=queries.SHINGLE_WORDS, radius=queries.HAMMING_RADIUS
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars`` for those rows. Other rows, including null texts, are unchanged."""
    redacted_col = unique_column_name(docs, "redacted")
    n_chars = F.when(
        F.col(redacted_col) != F.col("text"), F.length(redacted_col)
    ).otherwise(F.col("n_chars"))
    return (
        docs.withColumn(redacted_col, pii.redact_text("text"))
        .withColumns({"text": F.col(redacted_col), "n_chars": n_chars})
        .drop(redacted_col)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count. Copies keep their ``doc_id``."""
    weights = mixing.cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, weights, max_copies=queries.MAX_COPIES)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``token_ids`` for each row, including duplicates. Null texts have no tokens."""
    encoded_df = encoding.encode(docs, queries.load_corpus_tokenizer())
    return encoded_df.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids"
    )


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii_redaction", redact_personal_data),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
