"""Detect and mask personally identifiable information (PII), including obfuscated forms.

The detectors run on the raw text and again after `deobfuscation` has normalised it. Matches found
only in the second pass are mapped back to offsets in the original text. No shuffle is needed.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.batches import apply_text_udf
from reelhouse.llm.deobfuscation import OBFUSCATION_HINT_PATTERN, DeobfuscatedText
from reelhouse.llm.verdicts import apply_text_updates


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool


class Detector(NamedTuple):
    """A regex and validator for one kind of PII.

    Matches are leftmost and non-overlapping. A match rejected by `accepts` is dropped, not retried.
    """

    mark: str
    pattern: re.Pattern
    accepts: Callable[[re.Match], bool]


def _extract_digits(match: re.Match) -> list[int]:
    return [int(char) for char in match[0] if char.isdigit()]


def _is_ipv4_address(match: re.Match) -> bool:
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    return len(octets) == 4 and all(
        len(octet) < 4 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


# The suffixes of the email and ip patterns are optional so that a run of leading characters is
# scanned only once. If they were required, a long run would be rescanned from every start position.
DETECTORS = {
    "email": Detector(
        "@",
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        lambda match: match[1] is not None,
    ),
    "ip": Detector(
        ".", re.compile(r"[0-9]+(?:\.[0-9]+\.[0-9]+\.[0-9]+)?"), _is_ipv4_address
    ),
    "card": Detector("", re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    "phone": Detector(
        "+",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
}
PII_KINDS = tuple(DETECTORS)


def find_pii(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `spans`, an array of (kind, start, end, disguised), for each row.

    Spans are sorted by start, then kind. Offsets are in code points of the original text, with
    exclusive ends. Null and empty texts have no spans. Rows are processed independently, including
    duplicates and rows with a null id.
    """
    span_schema = "struct<kind: string, start: long, end: long, disguised: boolean>"
    return docs.select(
        "doc_id",
        apply_text_udf(docs, _find_chunk_spans, f"array<{span_schema}>").alias("spans"),
    )


def mask_pii(docs: DataFrame) -> DataFrame:
    """Replace each PII span with a placeholder such as `[EMAIL]`, keeping all rows and columns.

    Overlapping spans are merged and use the first span's placeholder. Other texts, including nulls,
    are unchanged. If there is an `n_chars` column, it is updated for modified texts.
    """
    masked = apply_text_udf(docs, _mask_chunk, "string")
    return apply_text_updates(
        docs.select(F.struct("*").alias("row"), masked.alias("new_text"))
    )


def find_pii_spans(text: str) -> list[Span]:
    """Return the sorted PII spans in one text."""
    detections = dict.fromkeys(_detect(text), False)
    deobfuscated = DeobfuscatedText(text)
    if deobfuscated.text != text:
        for kind, start, end in _detect(deobfuscated.text):
            detections.setdefault((kind, *deobfuscated.source_span(start, end)), True)
    spans = [Span(*span, is_obfuscated) for span, is_obfuscated in detections.items()]
    return sorted(
        spans, key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end)
    )


def _detect(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, detector in DETECTORS.items():
        if detector.mark in text:
            for match in filter(detector.accepts, detector.pattern.finditer(text)):
                yield kind, *match.span()


def _find_chunk_spans(texts: pa.Array) -> list[list[Span]]:
    candidate_mask = pc.match_substring_regex(
        texts, f"[0-9@]|{OBFUSCATION_HINT_PATTERN}"
    ).to_pylist()
    return [
        find_pii_spans(text.as_py()) if is_candidate else []
        for text, is_candidate in zip(texts, candidate_mask)
    ]


def _mask_chunk(texts: pa.Array) -> list[str | None]:
    """Return the masked texts, with None for unchanged ones to avoid serializing them back."""
    return [
        _mask_spans(text.as_py(), spans) if spans else None
        for text, spans in zip(texts, _find_chunk_spans(texts))
    ]


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
