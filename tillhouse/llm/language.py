"""Language identification with a byte-level convolutional network trained on labelled documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.byte_network import (
    WINDOW_SIZE,
    ByteNetwork,
    fit_network,
    extract_windows,
)
from tillhouse.llm.columns import as_column, unique_column_name, sanitize_text
from tillhouse.llm.shipping import ship_package
from tillhouse.operators.joins import lookup
from tillhouse.session import materialize

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
_MAY_BE_LETTER = np.array([byte >= 0x80 or chr(byte).isalpha() for byte in range(256)])
_WINDOWS_PER_BATCH = 96


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier, kilobytes in size. Without training data, it has no ``languages`` and no ``network``."""

    languages: tuple[str, ...]
    network: ByteNetwork | None

    def predict(self, texts: pa.Array) -> pa.Array:
        """Predict the language of each text by averaging per-window probabilities, weighted by letter count."""
        data, offsets = arrays.flatten_texts(texts)
        is_scorable = pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        ) & bool(self.languages)
        window_counts = -(-np.diff(offsets) // WINDOW_SIZE) * is_scorable
        window_text_idx = np.repeat(np.arange(len(texts)), window_counts)
        window_starts = offsets[
            window_text_idx
        ] + WINDOW_SIZE * arrays.positions_in_runs(window_counts)
        votes = np.zeros((len(texts), 1 + len(self.languages)))
        for i in range(0, len(window_starts), _WINDOWS_PER_BATCH):
            text_idx, starts = (
                values[i : i + _WINDOWS_PER_BATCH]
                for values in (window_text_idx, window_starts)
            )
            windows = extract_windows(
                data, starts, offsets[text_idx], offsets[text_idx + 1]
            )
            letter_counts = _MAY_BE_LETTER.take(windows[:, 1 : WINDOW_SIZE + 1]).sum(
                axis=1, keepdims=True
            )
            np.add.at(
                votes[:, 1:],
                text_idx,
                self.network.probabilities(windows) * letter_counts,
            )
        labels = pa.array([UNDETERMINED, *self.languages]).take(votes.argmax(axis=1))
        scores = votes.max(axis=1) / np.where(is_scorable, votes.sum(axis=1), 1)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores.round(4))], ["lang_pred", "score"]
        )


def train_language_model(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    sample_size: int = 10_000,
    excerpt_chars: int = 1024,
    steps: int = 600,
    seed: int = 0,
) -> LanguageModel:
    """Train a language classifier on the rows that have a label and contain at least one letter.

    The network is fitted on a stratified sample of at most ``sample_size`` excerpts of ``excerpt_chars`` characters,
    balanced across languages as far as the data allows. Documents and excerpt offsets are chosen by a hash of the text
    alone, so duplicates count once and the result does not depend on row order or other columns.
    """
    labelled = docs.select(
        as_column(label).cast("string").alias("label"),
        sanitize_text(text).alias("text"),
    )
    labelled = labelled.filter(
        F.col("label").isNotNull() & F.col("text").rlike(LETTER_PATTERN)
    )
    labelled = labelled.withColumn("draw", F.xxhash64("text", F.lit(seed)))
    label_counts = materialize(
        labelled.groupBy("label").agg(F.approx_count_distinct("draw").alias("texts")),
        "languages",
    )
    samples_per_label = sample_size / max(label_counts.count(), 1)
    sampled_docs = lookup(labelled, label_counts, "label").filter(
        F.shiftrightunsigned("draw", 32) / 2**32 * F.col("texts") < samples_per_label
    )
    start = 1 + F.pmod(
        "draw", F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))
    ).cast("int")
    excerpts = sampled_docs.select(
        "label", F.substring("text", start, excerpt_chars).alias("text")
    ).distinct()
    sample = (
        excerpts.orderBy(F.xxhash64("text"), "text", "label")
        .limit(sample_size)
        .toArrow()
    )
    if len(sample) == 0:
        return LanguageModel((), None)
    languages = sorted(sample["label"].unique().to_pylist())
    class_ids = pc.index_in(sample["label"], pa.array(languages)).to_numpy()
    data, offsets = arrays.flatten_texts(sample["text"].combine_chunks())
    return LanguageModel(
        tuple(languages), fit_network(data, offsets, class_ids, steps, seed)
    )


def predict_language(text: Column | str, model: LanguageModel) -> Column:
    """Return a struct of ``lang_pred`` and ``score`` (0 to 1), roughly the fraction of the text in that language."""
    ship_package(SparkSession.active())

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.predict(texts[rows]) for rows in arrays.slice_texts_by_bytes(texts)]
        )

    return predict_udf(sanitize_text(text))


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, computed from the full, untruncated text without a shuffle.

    Null texts and texts without letters get ``und`` and 0, as do all texts if the model is empty. Ties go to the first
    language in code point order. All rows, including duplicates, and all other columns are preserved; existing
    ``lang_pred`` and ``score`` columns are overwritten. Empty input returns an empty DataFrame.
    """
    prediction_col = unique_column_name(docs, "language")
    predictions = docs.withColumn(prediction_col, predict_language(text, model))
    return predictions.withColumns(
        {name: F.col(prediction_col)[name] for name in ("lang_pred", "score")}
    ).drop(prediction_col)


def filter_by_language(
    docs: DataFrame, model: LanguageModel, text: str = "text", min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, whose text is classified as a known language with at least ``min_score``."""
    prediction = predict_language(text, model)
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )
