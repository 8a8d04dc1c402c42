"""Jobs that run each operator on a directory of Parquet tables, using the corpus build settings."""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import encoding, language, mixing, pii, simhash, warc
from tillhouse.llm.byte_bpe import ByteBpe
from tillhouse.llm.columns import word_count
from tillhouse.llm.embedding_dedup import find_embedding_duplicates
from tillhouse.llm.ngram_model import train_ngram_model
from tillhouse.llm.scoring import score_documents
from tillhouse.llm.token_counts import TokenCounter, count_tokens
from tillhouse.operators.joins import lookup
from tillhouse.session import materialize, new_scratch_path

SHINGLE_WORDS = 4
HAMMING_RADIUS = 4
SOURCE_WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
CONTEXT_TOKENS = 4096
COSINE_THRESHOLD = 0.93


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def load_corpus_tokenizer(folder: str | None = None) -> ByteBpe:
    """Load the corpus's byte-level BPE tokenizer from ``folder``, falling back to ``TOKENIZER_DIR``."""
    return ByteBpe.from_file(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``; false for null."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(False)
    )


def train_corpus_language_model(docs: DataFrame) -> language.LanguageModel:
    """Train the language identification model on four of five folds, holding out the other for evaluation."""
    return language.train_language_model(docs.filter(~in_fold(0, 5)))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and SHA-256 digests of its IDs and decoded text."""
    tokenizer = load_corpus_tokenizer()
    return encoding.encode(read_table(spark, data_dir, "documents"), tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(encoding.pack_token_ids("token_ids"), 256).alias("ids_sha256"),
        F.sha2(encoding.decode("token_ids", tokenizer), 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum ID in its connected component of near duplicates."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash.near_duplicate_groups(
        docs, shingle_words=SHINGLE_WORDS, radius=HAMMING_RADIUS
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte count, SentencePiece token count, and whether it exceeds the context window."""
    counter = TokenCounter.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), counter, limit=CONTEXT_TOKENS
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and score, and whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language.identify_languages(docs, train_corpus_language_model(docs))
    return predictions.select(
        "doc_id", in_fold(0, 5).alias("held_out"), "lang_pred", "score"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-kind counts and a digest of each document's standard PII spans, and all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return pii.find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.STANDARD_KINDS
        ),
        F.sha2(format_spans(filter_spans(*pii.STANDARD_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, its source's size and target, and its contribution to the balanced mix, in words."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size")), "sizes"
    )
    plan = mixing.plan_mix(
        doc_sizes,
        mixing.cyclic_weights(doc_sizes, SOURCE_WEIGHTS),
        "size",
        max_copies=MAX_COPIES,
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "rate",
        "copies",
    )


def ngram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document log10 probabilities under a bigram model and unigram baseline trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(2, 7)
    model = train_ngram_model(docs.filter(~is_held_out))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's count of same-label near duplicates, its group, and whether deduplication keeps it."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), COSINE_THRESHOLD
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and return each page's payload metadata and revisit target."""
    archive_dir = new_scratch_path(spark, "web_archive")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC)
    )
    captures = warc.read_captures(spark, archive_dir, with_payloads=False).select(
        "capture_id",
        warc.metadata_field(warc.KEY_FIELD).cast("long").alias("page_id"),
        *(
            f"response.{field}"
            for field in ("payload_bytes", "payload_digest", "record_type")
        ),
        F.col("response.refers_to").alias("original"),
    )
    captures = materialize(captures, "captures")
    originals = captures.selectExpr("capture_id AS original", "page_id AS refers_to")
    revisits = lookup(captures.filter("original IS NOT NULL"), originals, "original")
    pages = captures.filter("original IS NULL").unionByName(
        revisits, allowMissingColumns=True
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
