"""A byte-level BPE tokenizer that can repair token ids at the boundaries of separately encoded text chunks."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, chain
from pathlib import Path

import tiktoken
from tokenizers import Tokenizer

# The byte-level pre-tokenization regex. BPE merges apply only within a pre-token.
PRE_TOKEN_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""
# In a vocabulary file these bytes map to themselves; the rest map to consecutive code points from U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
FIRST_REACH = 8


@dataclass(frozen=True)
class ByteBpe:
    """A tokenizer that produces the same ids as the ``tokenizers`` library does for the same file.

    Uses ``tiktoken``, which is several times faster, when merging by rank provably matches the file's merge rules.
    """

    definition: str
    token_bytes: list[bytes]
    special_ids: dict[str, int]
    merges_by_rank: bool

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        """Load a ``tokenizer.json``. Raise ValueError if it modifies the input text or lets tokens span words."""
        tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        spec = json.loads(definition := tokenizer.to_str())
        if not _is_plain_byte_level(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
        to_byte = {0x100 + index: byte for index, byte in enumerate(non_printable)}
        special_ids = {token["content"]: token["id"] for token in spec["added_tokens"]}
        by_id = {
            token_id: token.translate(to_byte).encode("latin-1")
            for token, token_id in spec["model"]["vocab"].items()
        }
        by_id |= {token_id: token.encode() for token, token_id in special_ids.items()}
        token_bytes = [by_id.get(token_id, b"") for token_id in range(max(by_id) + 1)]
        return cls(
            definition,
            token_bytes,
            special_ids,
            _ranks_match_merges(tokenizer, spec["model"], special_ids),
        )

    def encode(self, text: str) -> list[int]:
        if self.merges_by_rank:
            try:
                return self._by_rank.encode(text, allowed_special="all")
            except ValueError:
                pass  # tiktoken's regex engine fails on a million consecutive spaces; fall back to tokenizers.
        return self._by_pair.encode(text, add_special_tokens=False).ids

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join([self.token_bytes[token_id] for token_id in ids]).decode(
            errors="replace"
        )

    def join(self, chunks: Sequence[list[int]]) -> list[int]:
        """Combine the ids of consecutive chunks into the ids of the full text, regardless of where it was split.

        Boundaries are repaired from right to left. Repaired ids are final and are not revisited, so a long
        span without a word break is re-encoded only once, rather than once per boundary.
        """
        ids = list(chain.from_iterable(chunks))
        finalized = []
        for boundary in reversed(list(accumulate(map(len, chunks[:-1])))):
            if 0 < boundary < len(ids):
                start, repaired = self._repair(ids, boundary)
                finalized.append(repaired)
                del ids[start:]
        return list(chain(ids, *reversed(finalized)))

    def _repair(self, ids: list[int], boundary: int) -> tuple[int, list[int]]:
        """Return the index of a word break at or before the boundary, and the corrected ids from that index on.

        A window around the boundary is re-encoded, and doubled until the old and new ids match from each end
        to the nearest word break. No pre-token spans such a break or looks across it, so the result is exact.
        """
        radius = FIRST_REACH
        while True:
            start, end = max(boundary - radius, 0), min(boundary + radius, len(ids))
            left_break = next(
                (
                    index
                    for index in range(start, boundary + 1)
                    if self._is_word_break(ids, index)
                ),
                None,
            )
            right_break = next(
                (
                    index
                    for index in range(end, boundary - 1, -1)
                    if self._is_word_break(ids, index)
                ),
                None,
            )
            if left_break is not None and right_break is not None:
                new_ids = self.encode(self.decode(ids[start:end]))
                prefix_end = left_break - start
                suffix_start = len(new_ids) - (end - right_break)
                if (
                    new_ids[:prefix_end] == ids[start:left_break]
                    and new_ids[suffix_start:] == ids[right_break:end]
                ):
                    return left_break, new_ids[prefix_end:] + ids[end:]
            radius *= 2

    def _is_word_break(self, ids: list[int], index: int) -> bool:
        return index in (0, len(ids)) or (
            ids[index] in self._blank_first and ids[index - 1] in self._visible_last
        )

    @cached_property
    def _blank_first(self) -> set[int]:
        return {
            token_id
            for token_id, token in enumerate(self.token_bytes)
            if token[:1].isspace()
        }

    @cached_property
    def _visible_last(self) -> set[int]:
        last_chars = (token.decode(errors="replace")[-1:] for token in self.token_bytes)
        return {
            token_id
            for token_id, char in enumerate(last_chars)
            if char.strip() not in ("", "�")
        }

    @cached_property
    def _by_pair(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    @cached_property
    def _by_rank(self) -> tiktoken.Encoding:
        special_ids = set(self.special_ids.values())
        ranks = {
            token: token_id
            for token_id, token in enumerate(self.token_bytes)
            if token and token_id not in special_ids
        }
        return tiktoken.Encoding(
            "byte_bpe",
            pat_str=PRE_TOKEN_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self.special_ids,
        )


def _is_plain_byte_level(spec: dict) -> bool:
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model = spec["model"]
    return (
        spec["normalizer"] is None
        and [
            pre_tokenizer.get(name)
            for name in ("type", "add_prefix_space", "use_regex")
        ]
        == ["ByteLevel", False, True]
        and model["type"] == "BPE"
        and not any(
            model[name]
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token[name]
            for token in spec["added_tokens"]
            for name in ("lstrip", "rstrip", "single_word")
        )
        and all(
            token["content"].split() == [token["content"]]
            for token in spec["added_tokens"]
        )
    )


def _ranks_match_merges(
    tokenizer: Tokenizer, model: dict, special_ids: dict[str, int]
) -> bool:
    """Check that every byte is a token, ids increase in merge order, and merges rebuild every token from its bytes."""
    merged_ids = [model["vocab"][left + right] for left, right in model["merges"]]
    tokens = [token for token in model["vocab"] if token not in special_ids]
    return (
        sum(len(token) == 1 for token in tokens) == 256
        and merged_ids == sorted(set(merged_ids))
        and all(len(tokenizer.model.tokenize(token)) == 1 for token in tokens)
    )
