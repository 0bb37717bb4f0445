"""PII detection and redaction.

A regular expression finds candidate spans, a checksum or range check validates them, and context
words raise or lower their scores. Each text is processed within its partition, without a shuffle,
in time linear in its length.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from loadwright.llm import checksums
from loadwright.llm.checksums import extract_digits, luhn
from loadwright.llm.documents import select_texts
from loadwright.llm.tasks import map_texts

MIN_SCORE = 0.5
CONTEXT_CHARS = 48
CUE_BONUS = 0.3
NEGATIVE_CUE_PENALTY = 0.2

# Context words suggesting that a nearby number is not a personal identifier.
NEGATIVE_CUES = frozenset(
    "build invoice isbn order part release serial sku tracking version".split()
)

# (kind, start, end, score). Offsets are in code points, and the end is exclusive.
Span = tuple[str, int, int, float]

_WORD_PATTERN = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Recognizer:
    """A detection rule for one kind of PII.

    `score` is the base score of a validated match, and `cues` are the context words that boost
    it. `needs` is a prefilter regex: texts that do not match it are skipped. If `pattern` begins
    with a repeated character class, set `run` to that class, so that a long run that fails to
    match at its start is not retried from every character.
    """

    kind: str
    pattern: str
    confirm: Callable[[str], bool]
    score: float
    cues: str
    needs: str = "[0-9]"
    run: str | None = None


_CARD_CUES = "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
_IP_CUES = "address client host ip ipv login server"
_PHONE_CUES = (
    "call cell fax handy mobile móvil phone tel telefon teléfono telephone téléphone"
)

# These base scores are high enough that context never drops a validated match below MIN_SCORE.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
        bool,
        score=0.9,
        cues="contact correo courriel email kontakt mail",
        needs="@",
        run="[A-Za-z0-9._%+-]",
    ),
    Recognizer(
        "ip", r"[0-9]+(?:\.[0-9]+){3}", checksums.ipv4, 0.75, _IP_CUES, run="[0-9]"
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and luhn(value),
        score=0.8,
        cues=_CARD_CUES,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
        score=0.75,
        cues=_PHONE_CUES,
    ),
)

# The first three also detect adjacent numbers that the greedy patterns above merge into one
# match. Recognizers with a base score below MIN_SCORE only report matches near one of their cues.
EXTENDED_RECOGNIZERS = (
    Recognizer(
        "payment_card",
        r"\b(?:[0-9]{16,19}|3[47][0-9]{13}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}"
        r"|3[47][0-9]{2}([ -])[0-9]{6}\2[0-9]{5})\b",
        luhn,
        score=0.6,
        cues=_CARD_CUES,
    ),
    Recognizer(
        "dialled_number",
        r"(?:(?:\+[0-9]{1,3} ?)?\([0-9]{3}\) ?|\+[0-9]{1,3}[ .-][0-9]{3}[ .-])"
        r"[0-9]{3}[ .-][0-9]{4}\b",
        bool,
        score=0.6,
        cues=_PHONE_CUES,
    ),
    Recognizer(
        "local_number",
        r"\b(?:[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}|0[0-9](?:[ /.-]?[0-9]){7,10})\b",
        bool,
        score=0.3,
        cues=_PHONE_CUES,
    ),
    Recognizer("short_card", r"\b[0-9]{13,15}\b", luhn, 0.3, _CARD_CUES),
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}"
        r"| [A-Z0-9]{4}(?: (?![A-Z]{4})[A-Z0-9]{4}){1,6}(?: (?![A-Z]+\b)[A-Z0-9]{1,3})?)\b",
        checksums.iban,
        score=0.85,
        cues="account bank compte cuenta iban konto",
    ),
    Recognizer(
        "ssn",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        checksums.us_ssn,
        0.4,
        "security social ssn",
    ),
    Recognizer(
        "nir",
        r"\b[12](?: ?[0-9]{2}){3}(?: ?[0-9]{3}){2} ?[0-9]{2}\b",
        checksums.french_nir,
        score=0.45,
        cues="insee nir sécu sécurité sociale",
    ),
    Recognizer(
        "dni", r"\b[0-9]{8}-?[A-Z]\b", checksums.spanish_dni, 0.45, "dni documento nif"
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        checksums.ipv6,
        score=0.6,
        cues=_IP_CUES,
        needs=":",
    ),
)
RECOGNIZERS = BASE_RECOGNIZERS + EXTENDED_RECOGNIZERS


def _find_candidate_matches(recognizer: Recognizer, text: str) -> Iterator[re.Match]:
    """Yield the leftmost non-overlapping matches."""
    pattern = re.compile(recognizer.pattern)
    if recognizer.run is None:
        yield from pattern.finditer(text)
        return
    run_start_pattern = re.compile(f"(?<!{recognizer.run}){recognizer.pattern}")
    position = 0
    while match := pattern.match(text, position) or run_start_pattern.search(
        text, position
    ):
        yield match
        position = match.end()


def _score_match(recognizer: Recognizer, text: str, start: int, end: int) -> float:
    context = (
        f"{text[max(0, start - CONTEXT_CHARS):start]} {text[end:end + CONTEXT_CHARS]}"
    )
    words = set(_WORD_PATTERN.findall(context.lower()))
    has_cue = not words.isdisjoint(recognizer.cues.split())
    has_negative_cue = not words.isdisjoint(NEGATIVE_CUES)
    return round(
        min(
            1.0,
            recognizer.score
            + CUE_BONUS * has_cue
            - NEGATIVE_CUE_PENALTY * has_negative_cue,
        ),
        6,
    )


def find_spans(
    text: str, recognizers: Sequence[Recognizer], min_score: float
) -> list[Span]:
    """Return the PII spans in `text`, ordered by recognizer and then by start offset.

    Base recognizer spans are kept regardless of overlap. Other spans must include at least one
    character that no earlier span covers.
    """
    matched_prefilters = {
        prefilter
        for prefilter in {r.needs for r in recognizers}
        if re.search(prefilter, text)
    }
    spans = []
    covered = bytearray(len(text) if matched_prefilters else 0)
    for recognizer in (r for r in recognizers if r.needs in matched_prefilters):
        is_base = any(recognizer.kind == base.kind for base in BASE_RECOGNIZERS)
        for match in _find_candidate_matches(recognizer, text):
            start, end = match.span()
            if not (is_base or 0 in covered[start:end]) or not recognizer.confirm(
                match[0]
            ):
                continue
            if (score := _score_match(recognizer, text, start, end)) >= min_score:
                spans.append((recognizer.kind, start, end, score))
                covered[start:end] = b"\1" * (end - start)
    return spans


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= position:
            parts += [text[position:start], f"<{kind.upper()}>"]
        position = max(position, end)
    return "".join([*parts, text[position:]])


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return `doc_id` and the `spans` from `find_spans` for every input row.

    Rows with duplicate or null ids are included. Null or empty texts have no spans, and long texts
    are not truncated. A match that fails validation is dropped entirely. Other columns are
    ignored, and empty input returns no rows.
    """

    def detect_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            spans = [
                find_spans(text, recognizers, min_score)
                for text in batch["text"].to_pylist()
            ]
            yield batch["doc_id"], spans

    span_type = "struct<kind: string, start: long, end: long, score: double>"
    return map_texts(
        select_texts(docs), detect_spans, f"doc_id long, spans array<{span_type}>"
    )


def redact_pii(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Replace each PII span in `text` with a tag such as `<EMAIL>`, preserving nulls.

    Overlapping spans are merged and use the first span's tag.
    """

    @arrow_udf("string")
    def mask(values: pa.Array) -> pa.Array:
        raw_texts = (value.as_py() for value in values)
        masked = (
            raw and _mask_spans(raw, find_spans(raw, recognizers, min_score))
            for raw in raw_texts
        )
        return pa.array(masked, pa.string())

    return mask(make_valid_utf8(text.cast("string")))
