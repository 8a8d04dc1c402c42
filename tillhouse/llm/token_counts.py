"""SentencePiece token counting that skips BPE merges for words known to be a single token.

No vocabulary piece has a space after a non-space character, so text can be split at those spaces into pre-tokens
that encode independently. Pre-tokens verified in advance to encode as a single token are counted with a table
lookup. Only the rest go through BPE merging, once per distinct pre-token in each text slice.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillhouse.llm import arrays
from tillhouse.llm.columns import sanitize_text
from tillhouse.llm.shipping import ship_package

SPACE_MARK = "▁"
# Test string for detecting normalization: outer and double spaces, a tab, uppercase, a ligature, a full-width letter.
_NORMALIZATION_PROBE = " A  b\tﬁＡé\n "
_CHUNK_BYTES = 4 * arrays.MEGABYTE


@dataclass(frozen=True)
class TokenCounter:
    """A serialized SentencePiece model and ``whole_tokens``, the pre-tokens that each encode to exactly one token."""

    model: bytes
    whole_tokens: pa.Array

    @classmethod
    def from_file(cls, path: str) -> TokenCounter:
        """Load a model and compute ``whole_tokens``. Raise ValueError if it normalizes text or merges across words."""
        model = Path(path).read_bytes()
        processor = SentencePieceProcessor(model_proto=model)
        pieces = [
            piece.replace(SPACE_MARK, " ")
            for piece in processor.id_to_piece(list(range(len(processor))))
        ]
        if (
            processor.normalize(_NORMALIZATION_PROBE).replace(SPACE_MARK, " ")
            != " " + _NORMALIZATION_PROBE
        ):
            raise ValueError(
                f"{path} must put one space before a text and otherwise leave it as it is"
            )
        if " " not in pieces or any(" " in piece.lstrip(" ") for piece in pieces):
            raise ValueError(f"{path} has pieces that span words, or none for a space")
        candidates = [piece for piece in pieces if piece.startswith(" ")]
        lengths = _merged_lengths(processor, candidates)
        return cls(
            model,
            pa.array(
                [
                    " ",
                    *(
                        piece
                        for piece, length in zip(candidates, lengths)
                        if length == 1
                    ),
                ]
            ),
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        pre_tokens, pre_token_counts = _pre_tokenize(texts)
        encoded = pre_tokens.dictionary_encode()
        distinct = encoded.dictionary.cast(pa.string())
        needs_merge = ~pc.is_in(distinct, self.whole_tokens).to_numpy(
            zero_copy_only=False
        )
        lengths = np.ones(len(distinct), np.int64)
        lengths[needs_merge] = _merged_lengths(
            self._processor, distinct.filter(needs_merge).to_pylist()
        )
        return arrays.run_sums(lengths[encoded.indices.to_numpy()], pre_token_counts)

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)


def token_count(text: Column | str, counter: TokenCounter) -> Column:
    """Return the number of tokens in the full text, excluding BOS and EOS; 0 for null or empty text."""
    ship_package(spark := SparkSession.active())
    broadcast_counter = spark.sparkContext.broadcast(counter)

    @F.arrow_udf("long")
    def token_count_udf(texts: pa.Array) -> pa.Array:
        slices = arrays.slice_texts_by_bytes(texts, _CHUNK_BYTES)
        return pa.array(
            np.concatenate(
                [
                    broadcast_counter.value.count(texts[row_slice])
                    for row_slice in slices
                ]
            )
        )

    return token_count_udf(sanitize_text(text))


def count_tokens(
    docs: DataFrame, counter: TokenCounter, text: str = "text", limit: int = 4096
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (``n_tokens > limit``) columns, without a shuffle.

    Both counts are 0 for null or empty text, and long texts are not truncated. All rows, including duplicates, and
    all other columns are preserved; existing columns with these three names are overwritten. Empty input returns an
    empty DataFrame.
    """
    size_cols = {
        "n_bytes": F.octet_length(sanitize_text(text)).cast("long"),
        "n_tokens": token_count(text, counter),
    }
    return docs.withColumns(size_cols).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened pre-tokens of all texts, including leading spaces, and the pre-token count per text."""
    data, offsets = arrays.flatten_texts(pc.replace_substring(texts, SPACE_MARK, " "))
    non_empty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][non_empty], ord(" "))
    offsets = offsets + arrays.lengths_to_offsets(non_empty)
    is_space = data == ord(" ")
    is_start = is_space & ~np.roll(is_space, 1)
    is_start[offsets[:-1][non_empty]] = True
    starts = np.flatnonzero(is_start)
    return arrays.binary_array(data, np.append(starts, len(data))), np.diff(
        np.searchsorted(starts, offsets)
    )


def _merged_lengths(
    processor: SentencePieceProcessor, pre_tokens: list[str]
) -> list[int]:
    """Return each pre-token's encoded length. The first space is stripped because the model adds it back."""
    return [
        len(ids)
        for ids in processor.encode([token[1:] for token in pre_tokens], num_threads=1)
    ]
