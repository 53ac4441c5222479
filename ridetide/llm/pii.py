"""Detect and redact personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass finds every anchor in a text, and parsers inspect only the characters around
those matches. Documents are processed within their partition, without a shuffle.
"""

from collections import defaultdict
from collections.abc import Sequence

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ridetide.llm.batches import text_or_empty, sanitize_utf8, with_computed_columns
from ridetide.llm.pii_parsers import ANCHORS, Span

# Base types are detected by format alone; the rest need a keyword or additional parsing.
BASE_PII_TYPES = ("email", "ip", "card", "phone")
PII_TYPES = (
    *BASE_PII_TYPES,
    "spelled_email",
    "ipv6",
    "card_in_run",
    "phone_in_run",
    "local_phone",
    "street_address",
    "iban",
    "account",
    "ssn",
    "url_login",
    "secret",
)


def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for anchors, parsers in ANCHORS.items():
        for anchor in anchors:
            automaton.add_word(anchor, (len(anchor), parsers))
    automaton.make_automaton()
    return automaton


def find_spans(texts: pa.Array) -> list[list[Span]]:
    """Return each text's PII spans, sorted by start offset and then `PII_TYPES` order. Texts must be non-null."""
    automaton, spans_by_text = _build_automaton(), []
    for text, lowercased in zip(texts.to_pylist(), pc.ascii_lower(texts).to_pylist()):
        spans, consumed = [], defaultdict(int)
        for last_index, (length, parsers) in automaton.iter(lowercased):
            start = last_index + 1 - length
            for parse in parsers:
                if start >= consumed[parse]:
                    consumed[parse], valid_spans = parse(
                        text, start, last_index + 1, consumed[parse]
                    )
                    spans.extend(valid_spans)
        spans_by_text.append(
            sorted(spans, key=lambda span: (span[1], PII_TYPES.index(span[0]), span[2]))
        )
    return spans_by_text


def with_personal_data(docs: DataFrame) -> DataFrame:
    """Add a `spans` column with the `kind`, `start` and exclusive `end` of each PII match in `text`.

    Offsets are in code points, and spans of different types may overlap. Null or empty texts have no
    spans, and long texts are not truncated. Each row is scanned independently, including duplicates.
    An existing `spans` column is overwritten; other columns are unchanged. Empty input gives empty output.
    """
    schema = "spans array<struct<kind: string, start: int, end: int>>"
    return with_computed_columns(
        docs, lambda texts: {"spans": find_spans(texts)}, schema, text_or_empty()
    )


def _redact_spans(text: str, spans: Sequence[Span]) -> str:
    parts, position = [], 0
    for pii_type, start, end in spans:
        if start >= position:
            parts += [text[position:start], f"[{pii_type.upper()}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]])


def redact_pii(docs: DataFrame) -> DataFrame:
    """Replace each PII match in `text` with a placeholder for its type, such as `[EMAIL]`.

    Overlapping matches are merged under the first one's placeholder. No rows are dropped. Texts without
    matches, null texts and all other columns are unchanged, except that invalid UTF-8 in `text` becomes U+FFFD.
    """

    def redact_batch(texts: pa.Array) -> dict[str, list[str | None]]:
        texts_with_spans = zip(texts.to_pylist(), find_spans(texts.fill_null("")))
        return {
            "text": [
                _redact_spans(text, spans) if spans else text
                for text, spans in texts_with_spans
            ]
        }

    return with_computed_columns(docs, redact_batch, "text string", sanitize_utf8())
