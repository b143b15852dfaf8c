"""Detect credentials in text using known patterns and sliding-window entropy."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, isnotnull, when

from wardlens.llm.frames import sanitize_text

Span = tuple[str, int, int]


@dataclass(frozen=True)
class SecretPattern:
    """A regex for a known secret format. Capture ``group`` is a secret if it has at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int
    group: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule that flags a run of ``characters`` if any ``window`` has at least ``min_bits`` per character."""

    kind: str
    characters: str
    window: int
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        2,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]+", 20),
    SecretPattern("hex", r"[0-9a-f]{24,}", 24),
)

# About 99% of random windows drawn from each class reach its threshold.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9a-fA-F", 32, 3.25),
    CharacterClass("entropy_base32", "A-Z2-7", 24, 3.45),
    CharacterClass("entropy_base64", r"A-Za-z0-9+/_\-", 24, 3.85),
)

# High-entropy strings that are not secrets. A pattern must match the entire token.
ALLOW_LIST = (
    r"[a-z]*(?:[A-Z][a-z]{2,})*",  # words and CamelCase names
    r"[/_+-]*(?:(?:[A-Z]?[a-z]+[0-9]{0,4}|[A-Z]+[0-9]{0,4}|[0-9]+)(?:[/_+-]+|$))+",  # numbers, paths and slugs
    r"(?i)(?:.*[/_-])?[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",  # UUIDs
    r"(?i).*(?:example|placeholder|changeme|abcdefgh|01234567).*",  # documentation placeholders
)


def window_entropies(token: str, window_size: int) -> Iterator[float]:
    """Yield the Shannon entropy of each sliding window of ``token`` in bits per character, in O(1) per step."""
    entropy_terms = [
        count * math.log2(max(count, 1)) for count in range(window_size + 1)
    ]
    counts = Counter(token[:window_size])
    total = sum(entropy_terms[count] for count in counts.values())
    yield math.log2(window_size) - total / window_size
    for outgoing, incoming in zip(token, token[window_size:]):
        for character, delta in ((outgoing, -1), (incoming, 1)):
            total += (
                entropy_terms[counts[character] + delta]
                - entropy_terms[counts[character]]
            )
            counts[character] += delta
        yield math.log2(window_size) - total / window_size


@dataclass(frozen=True)
class SecretScanner:
    """A configurable secret detector. The allow-list suppresses entropy findings only, never pattern matches.

    A pattern's span covers only the secret or, with ``whole_matches``, the entire regex match,
    such as the key as well as the value of an assignment.
    """

    shapes: tuple[SecretPattern, ...] = SECRET_PATTERNS
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allow_list: tuple[str, ...] = ALLOW_LIST
    whole_matches: bool = False

    def spans(self, text: str) -> list[Span]:
        """Return (kind, start, exclusive end) spans in code points, sorted by start and then by rule order."""
        return sorted(
            [*self._by_shape(text), *self._by_entropy(text)], key=lambda span: span[1]
        )

    def _by_shape(self, text: str) -> Iterator[Span]:
        for rule in self.shapes:
            for match in re.finditer(rule.pattern, text):
                if len(match[rule.group]) >= rule.min_length:
                    yield rule.kind, *match.span(
                        0 if self.whole_matches else rule.group
                    )

    def _by_entropy(self, text: str) -> Iterator[Span]:
        """Yield spans of high-entropy tokens, each reported under the first character class that flags it."""
        if not self.classes:
            return
        alphabet = "".join(c.characters for c in self.classes)
        min_window = min(c.window for c in self.classes)
        for candidate in re.finditer(
            f"(?<![{alphabet}])[{alphabet}]{{{min_window},}}", text
        ):
            seen_spans = set()
            for rule in self.classes:
                for match in re.compile(
                    f"[{rule.characters}]{{{rule.window},}}"
                ).finditer(text, *candidate.span()):
                    if match.span() not in seen_spans and self._is_secret(
                        match[0], rule
                    ):
                        seen_spans.add(match.span())
                        yield rule.kind, *match.span()

    def _is_secret(self, token: str, rule: CharacterClass) -> bool:
        is_high_entropy = any(
            entropy >= rule.min_bits for entropy in window_entropies(token, rule.window)
        )
        return is_high_entropy and not any(
            re.fullmatch(pattern, token) for pattern in self.allow_list
        )

    def redact(self, text: str, marker: str) -> str:
        """Replace each secret in the text with ``marker``, merging overlapping spans."""
        parts, last_end = [], 0
        for _, start, end in self.spans(text):
            if start >= last_end:
                parts += [text[last_end:start], marker]
            last_end = max(last_end, end)
        return "".join([*parts, text[last_end:]])


def find_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Scan each full ``text`` and add ``secrets``, an array of ``kind``, ``start`` and ``end`` structs.

    Offsets are in code points, the end is exclusive, and spans of different kinds may overlap. Null
    and empty texts get an empty array. Rows, including duplicates, are scanned independently without a
    shuffle. Other columns pass through, but an existing ``secrets`` column is overwritten.
    """

    @arrow_udf("array<struct<kind string, start int, end int>>")
    def scan_udf(texts: pa.Array) -> pa.Array:
        span_type = pa.struct(
            {"kind": pa.string(), "start": pa.int32(), "end": pa.int32()}
        )
        return pa.array(
            [scanner.spans(text.as_py()) for text in texts], pa.list_(span_type)
        )

    return docs.withColumn("secrets", scan_udf(sanitize_text()))


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner(), marker: str = "[SECRET]"
) -> DataFrame:
    """Replace the spans of ``text`` detected by ``find_secrets`` with ``marker``. Null texts stay null."""

    @arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (scanner.redact(text.as_py(), marker) for text in texts),
            pa.string(),
            size=len(texts),
        )

    return docs.withColumn("text", when(isnotnull("text"), redact_udf(sanitize_text())))
