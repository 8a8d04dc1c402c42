"""PII detection and redaction using only native Spark expressions, with no shuffle.

A regex finds candidate spans, a validator such as a checksum confirms them, and nearby keywords raise or lower their
confidence scores. The patterns use possessive quantifiers and are anchored to valid start positions, so they run in
linear time and do not overflow the stack on very long runs of letters or digits.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import as_column, let, prefix_scan, sanitize_text

CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.25
MIN_SCORE = 0.5
_SPANS_TYPE = "array<struct<start: int, longest_first: int, rank: int, end: int, score: double, standard: boolean>>"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    ``clue`` is a regex character class used as a prefilter: every match of ``pattern`` must contain one of its
    characters, and texts with none are skipped. ``supporting`` and ``opposing`` keywords near a validated match raise
    and lower its ``score``. A span of a non-``standard`` kind is reported only if no other span contains it.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column] | None
    score: float
    supporting: tuple[str, ...] = ()
    opposing: tuple[str, ...] = ()
    standard: bool = False
    clue: str = "0-9"


def passes_luhn(digits: Column) -> Column:
    """Validate a card number's Luhn checksum: double every second digit from the right, then sum digits mod 10."""

    def luhn_value(digit: Column, i: Column) -> Column:
        return F.when(i % 2 == 1, digit * 2 - (digit > 4).cast("int") * 9).otherwise(
            digit
        )

    values = F.transform(
        F.split(F.reverse(digits), ""),
        lambda char, i: luhn_value(F.ascii(char) - ord("0"), i),
    )
    return F.aggregate(values, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Validate the mod-97 checksum of an IBAN. The input must not contain spaces."""
    rearranged = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    values = F.transform(
        F.split(rearranged, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )
    remainder = F.aggregate(
        values,
        F.lit(0),
        lambda acc, x: (acc * F.when(x > 9, 100).otherwise(10) + x) % 97,
    )
    return remainder == 1


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _make_card_validator(min_digits: int) -> Callable[[Column], Column]:
    return lambda match: F.when(
        F.length(_extract_digits(match)).between(min_digits, 19),
        passes_luhn(_extract_digits(match)),
    )


def _is_ip_address(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(8, 15)


def _is_iban(match: Column) -> Column:
    iban = F.replace(match, F.lit(" "))
    return F.when(F.length(iban).between(15, 34), passes_mod_97(iban))


def _is_valid_ssn(ssn: Column) -> Column:
    return ~ssn.rlike("^(000|666|9)|-00-|0000$")


# Context keywords that indicate each kind of PII, or a likely false positive such as a version or serial number.
_EMAIL_KEYWORDS = ("email", "mail", "contact", "courriel", "correo")
_IP_KEYWORDS = ("ip", "host", "server", "client", "address")
_VERSION_KEYWORDS = ("version", "release", "build", "section")
_CARD_KEYWORDS = (
    "card",
    "visa",
    "mastercard",
    "amex",
    "credit",
    "debit",
    "carte",
    "karte",
    "tarjeta",
)
_PHONE_KEYWORDS = (
    "phone",
    "tel",
    "telephone",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_BANK_KEYWORDS = ("iban", "bank", "account", "konto", "compte", "cuenta")
_SSN_KEYWORDS = ("ssn", "social security")
_SERIAL_KEYWORDS = ("order", "invoice", "isbn", "serial", "tracking", "sku")

_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_EMAIL_PATTERN = rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_ISSUED_CARD_PATTERN = r"[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[0-9]{3}([ -]?)[0-9]{6}\2[0-9]{4,5}"
_PHONE_PREFIX_PATTERN = (
    r"(?:\+[0-9]{1,3} ?)?\([0-9]{3}\) ?|\+[0-9]{1,3}[ .-][0-9]{3}[ .-]"
)


def _with_word_boundaries(pattern: str) -> str:
    return f"(?<![A-Za-z0-9])(?:{pattern})(?![A-Za-z0-9])"


# Base scores of the standard kinds are high enough that context cannot push them below MIN_SCORE. Their greedy patterns
# miss numbers adjacent to other digits; the fixed-format card (pan) and phone (tel) patterns catch those.
RECOGNIZERS = (
    Recognizer(
        "email", _EMAIL_PATTERN, None, 0.9, _EMAIL_KEYWORDS, standard=True, clue="@"
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip_address,
        0.75,
        _IP_KEYWORDS,
        _VERSION_KEYWORDS,
        True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _make_card_validator(16),
        0.8,
        _CARD_KEYWORDS,
        _SERIAL_KEYWORDS,
        True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_phone,
        0.75,
        _PHONE_KEYWORDS,
        _SERIAL_KEYWORDS,
        True,
    ),
    Recognizer(
        "pan",
        _with_word_boundaries(_ISSUED_CARD_PATTERN),
        _make_card_validator(14),
        0.6,
        _CARD_KEYWORDS,
        _SERIAL_KEYWORDS,
    ),
    Recognizer(
        "tel",
        _with_word_boundaries(f"(?:{_PHONE_PREFIX_PATTERN})[0-9]{{3}}[ .-][0-9]{{4}}"),
        None,
        0.6,
        _PHONE_KEYWORDS,
    ),
    Recognizer(
        "tel",
        _with_word_boundaries(r"[2-9][0-9]{2}([.-])[0-9]{3}\1[0-9]{4}"),
        None,
        0.3,
        _PHONE_KEYWORDS,
        _SERIAL_KEYWORDS,
    ),
    Recognizer(
        "iban",
        _with_word_boundaries(
            "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3}|[A-Z]{1,3})?"
        ),
        _is_iban,
        0.8,
        _BANK_KEYWORDS,
    ),
    Recognizer(
        "ssn",
        _with_word_boundaries("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        _is_valid_ssn,
        0.3,
        _SSN_KEYWORDS,
        _SERIAL_KEYWORDS,
    ),
)
STANDARD_KINDS = tuple(
    recognizer.kind for recognizer in RECOGNIZERS if recognizer.standard
)


def detect_pii_spans(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return PII spans as an array of (``kind``, ``start``, ``end``, ``score``) structs; empty for null or empty text.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Spans are sorted by kind, in recognizer
    order, and then by start. Matches of the same pattern never overlap, but matches of different patterns may.
    """
    spans = let(
        sanitize_text(text),
        lambda clean_text: _find_spans(clean_text, recognizers, min_score, F.length),
    )
    sorted_spans = F.sort_array(
        F.transform(
            spans, lambda span: _named_struct(rank=span["rank"], **_fields(span))
        )
    )
    kinds = F.lit([recognizer.kind for recognizer in recognizers])
    return F.transform(
        sorted_spans,
        lambda span: _named_struct(kind=kinds[span["rank"]], **_fields(span)),
    )


def redact_text(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Replace each PII span with a tag such as ``<EMAIL>``. Null input returns null.

    Overlapping spans merge into one tag, taken from the earliest span. Ties go to the longest, then recognizer order.
    """
    tags = F.lit([f"<{recognizer.kind.upper()}>" for recognizer in recognizers])

    def replace_spans(data: Column, spans: Column, max_ends: Column) -> Column:
        def prefix_and_tag(span: Column, i: Column) -> Column:
            prefix = F.substring(
                data, max_ends[i] + 1, span["start"] - max_ends[i]
            ).cast("string")
            return F.when(
                span["start"] >= max_ends[i], F.concat(prefix, tags[span["rank"]])
            )

        suffix = F.substr(data, F.element_at(max_ends, -1) + 1).cast("string")
        return F.concat(F.array_join(F.transform(spans, prefix_and_tag), ""), suffix)

    def redact(clean_text: Column) -> Column:
        # Use byte offsets, because slicing at a code point offset requires scanning the string from the start.
        spans = _find_spans(clean_text, recognizers, min_score, F.octet_length)
        data = clean_text.cast("binary")
        return let(
            spans,
            lambda spans: let(
                data,
                lambda data: let(
                    _running_max_end(spans),
                    lambda ends: replace_spans(data, spans, ends),
                ),
            ),
        )

    return F.when(as_column(text).isNotNull(), let(sanitize_text(text), redact))


def find_personal_data(
    docs: DataFrame, text: str = "text", min_score: float = MIN_SCORE
) -> DataFrame:
    """Add a ``spans`` column computed by ``detect_pii_spans``. The ``min_score`` threshold is inclusive.

    Null and empty texts have no spans, and long texts are not truncated. All rows, including duplicates, and all other
    columns are preserved; an existing ``spans`` column is overwritten. Empty input returns an empty DataFrame.
    """
    return docs.withColumn("spans", detect_pii_spans(text, min_score=min_score))


def redact_personal_data(
    docs: DataFrame, text: str = "text", min_score: float = MIN_SCORE
) -> DataFrame:
    """Apply ``redact_text`` to the text column, preserving all rows and columns. Texts without PII are unchanged."""
    return docs.withColumn(text, redact_text(text, min_score=min_score))


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _fields(span: Column) -> dict[str, Column]:
    return {name: span[name] for name in ("start", "end", "score")}


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return prefix_scan(F.concat(F.array(F.lit(0)), spans["end"]), F.greatest)


def _find_spans(
    text: Column,
    recognizers: Sequence[Recognizer],
    min_score: float,
    length_fn: Callable[[Column], Column],
) -> Column:
    """Return spans that pass the score and containment filters, sorted by start. ``length_fn`` sets the offset unit."""

    def drop_contained(spans: Column, max_ends: Column) -> Column:
        return F.filter(
            spans, lambda span, i: span["standard"] | (span["end"] > max_ends[i])
        )

    kinds = [recognizer.kind for recognizer in recognizers]
    candidates = F.concat(
        *(
            _find_candidate_spans(text, rec, kinds.index(rec.kind), length_fn)
            for rec in recognizers
        )
    )
    confident = F.sort_array(
        F.filter(candidates, lambda span: span["score"] >= min_score)
    )
    accepted = let(
        confident,
        lambda spans: let(
            _running_max_end(spans), lambda ends: drop_contained(spans, ends)
        ),
    )
    prefilter_chars = "".join(
        dict.fromkeys(recognizer.clue for recognizer in recognizers)
    )
    return F.when(text.rlike(f"[{prefilter_chars}]"), accepted).otherwise(
        F.array().cast(_SPANS_TYPE)
    )


def _find_candidate_spans(
    text: Column,
    recognizer: Recognizer,
    rank: int,
    length_fn: Callable[[Column], Column],
) -> Column:
    """Return a span for every regex match. The score is null if the match fails validation.

    Spark does not return match offsets, so they are computed as a prefix sum of the match and gap lengths.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            before = F.right(gaps[i], F.lit(CONTEXT_CHARS))
            after = F.left(gaps[i + 1], F.lit(CONTEXT_CHARS))
            score = _score_with_context(recognizer, F.concat_ws(" ", before, after))
            return _named_struct(
                start=end - length_fn(matches[i]),
                longest_first=-end,
                rank=F.lit(rank),
                end=end,
                score=(
                    F.when(recognizer.confirm(matches[i]), score)
                    if recognizer.confirm
                    else score
                ),
                standard=F.lit(recognizer.standard),
            )

        segment_lengths = F.transform(
            matches, lambda match, i: length_fn(gaps[i]) + length_fn(match)
        )
        return F.transform(prefix_scan(segment_lengths, operator.add), build_span)

    def locate_matches(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array().cast(_SPANS_TYPE))

    return let(F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), locate_matches)


def _score_with_context(recognizer: Recognizer, context: Column) -> Column:
    def contains_any(keywords: tuple[str, ...]) -> Column:
        alternation = "|".join(rf"\Q{keyword}\E" for keyword in keywords)
        return (
            context.rlike(rf"(?iU)\b(?:{alternation})\b").cast("int")
            if keywords
            else F.lit(0)
        )

    score = recognizer.score + CONTEXT_WEIGHT * (
        contains_any(recognizer.supporting) - contains_any(recognizer.opposing)
    )
    return F.round(F.greatest(F.least(score, F.lit(1.0)), F.lit(0.0)), 6)
