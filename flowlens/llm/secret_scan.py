"""Secret detection and redaction using three fixed regex patterns and statistical randomness tests.

A corpus contains millions of long tokens, so some look random by chance. The Benjamini-Hochberg procedure therefore
sets detection thresholds over all candidates in the corpus, separately for each encoding and length bucket. A bucket
dominated by short identifiers gets a stricter threshold without reducing recall for long keys.
"""

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from flowlens.llm.batches import (
    Columns,
    map_batches,
    text_column,
    split_text_batches,
    with_arrow_columns,
)
from flowlens.llm.randomness import infer_encoding, run_randomness_tests

KINDS = ("assign", "access", "hex", "random")

# Maps each pattern-based kind to its regex and the minimum length of the ``value`` group, which captures the secret.
_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(?P<value>AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"(?P<value>[0-9a-f]{24,})", 24),
}
# Base64, base64url and alphanumeric character classes. The last one finds keys inside a path or after a prefix.
_TOKEN_CHARACTERS = ("[A-Za-z0-9+/]", "[A-Za-z0-9_-]", "[A-Za-z0-9]")
_WORD_OR_NUMBER = re.compile("[A-Z]?[a-z]+|[A-Z]+|[0-9]+")

# P-values are rounded up into log-scale bins (grades), this many per decade, to keep their histogram small.
_GRADES_PER_DECADE = 10
_MIN_P_VALUE = 1e-20

_SPANS_SCHEMA = (
    "secrets array<struct<kind: string, start: int, end: int, value_start: int>>"
)

# An (encoding, length bucket) pair. Bucket boundaries grow by a factor of about 1.4.
Stratum = tuple[str, int]


class Secret(NamedTuple):
    """A detected secret's span in code points, ``end`` exclusive. Text before ``value_start`` is only its label."""

    kind: str
    start: int
    end: int
    value_start: int


@dataclass(frozen=True)
class SecretScanner:
    """Scans the full text of each row for secrets, regardless of length. Duplicate rows are scanned independently.

    Null or empty text has no secrets, and empty input produces empty output. Text is never shuffled: the first pass
    counts candidates by p-value grade, and the second reports the findings.

    Attributes:
        min_token_chars: Minimum token length to test; the randomness tests have no power on shorter tokens.
        false_discovery_rate: Expected fraction of false positives among each stratum's ``random`` findings.
    """

    min_token_chars: int = 20
    false_discovery_rate: float = 0.05
    text_col: str = "text"

    def __post_init__(self):
        if self.min_token_chars < 2 or not 0 <= self.false_discovery_rate < 1:
            raise ValueError(
                "min_token_chars must be at least 2, and false_discovery_rate from 0 to below 1"
            )

    def scan(self, documents: DataFrame) -> DataFrame:
        """Add or replace ``secrets``, an array of ``Secret`` sorted by start offset and then by ``KINDS`` order.

        Kinds are detected independently, so their spans may overlap. Each pattern-based kind uses leftmost,
        non-overlapping matching. For nested ``random`` tokens, only the outermost is reported.
        """
        find_secrets = partial(self._find, self.pass_marks(documents))
        return with_arrow_columns(
            documents,
            lambda texts: {"secrets": find_secrets(texts)},
            _SPANS_SCHEMA,
            text_column(self.text_col),
        )

    def redact(self, documents: DataFrame, placeholder: str = "[SECRET]") -> DataFrame:
        """Add or replace ``n_secrets`` and ``redacted_text``, substituting a placeholder for each secret value.

        Overlapping values share one placeholder. ``redacted_text`` is null for rows with no secrets.
        """
        find_secrets = partial(self._find, self.pass_marks(documents))

        def redact_batch(texts: pa.Array) -> Columns:
            secrets_by_row = find_secrets(texts)
            redacted = [
                _redact_text(text.as_py(), secrets, placeholder) if secrets else None
                for text, secrets in zip(texts, secrets_by_row)
            ]
            return {
                "n_secrets": list(map(len, secrets_by_row)),
                "redacted_text": redacted,
            }

        return with_arrow_columns(
            documents,
            redact_batch,
            "n_secrets long, redacted_text string",
            text_column(self.text_col),
        )

    def pass_marks(self, documents: DataFrame) -> dict[Stratum, int]:
        """Compute the minimum grade for reporting a secret in each stratum, omitting strata with no discoveries."""

        def grade_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in split_text_batches(batches):
                if grade_rows := [
                    (*stratum, grade)
                    for _, _, stratum, grade in self._candidates(batch["text"])
                ]:
                    yield dict(
                        zip(("encoding", "length_class", "grade"), zip(*grade_rows))
                    )

        texts_df = documents.select(text_column(self.text_col).alias("text"))
        grades_df = map_batches(
            texts_df, grade_candidates, "encoding string, length_class int, grade int"
        )
        # Safe to collect: at most 7 encodings x 62 length buckets x 201 grades, regardless of corpus size.
        grade_counts = sorted(
            grades_df.groupBy("encoding", "length_class", "grade").count().collect()
        )
        thresholds = {
            stratum: benjamini_hochberg(
                {row.grade: row["count"] for row in rows}, self.false_discovery_rate
            )
            for stratum, rows in groupby(
                grade_counts, key=lambda row: (row.encoding, row.length_class)
            )
        }
        return {
            stratum: threshold
            for stratum, threshold in thresholds.items()
            if threshold is not None
        }

    def _candidates(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, tuple[int, int], Stratum, int]]:
        """Yield (row index, span, stratum, grade) for each candidate token, with outer tokens before nested ones."""
        patterns = [
            re.compile(f"{char_class}{{{self.min_token_chars},}}")
            for char_class in _TOKEN_CHARACTERS
        ]
        for row_idx, run in _find_matches(
            texts, f"[A-Za-z0-9+/_-]{{{self.min_token_chars},}}"
        ):
            spans = {
                match.span()
                for pattern in patterns
                for match in pattern.finditer(run.string, *run.span())
            }
            for start, end in sorted(spans, key=lambda span: (span[0], -span[1])):
                if not _WORD_OR_NUMBER.fullmatch(token := run.string[start:end]):
                    results = run_randomness_tests(token, infer_encoding(token))
                    stratum = results.encoding.name, int(2 * math.log2(len(token)))
                    yield row_idx, (start, end), stratum, p_value_to_grade(
                        results.p_value
                    )

    def _find(
        self, thresholds: Mapping[Stratum, int], texts: pa.Array
    ) -> list[list[Secret]]:
        findings = [[] for _ in range(len(texts))]
        for kind, (pattern, min_length) in _PATTERNS.items():
            for row_idx, match in _find_matches(texts, pattern):
                if len(match["value"]) >= min_length:
                    findings[row_idx].append(
                        Secret(kind, *match.span(), match.start("value"))
                    )
        last_reported_end = [0] * len(texts)
        for row_idx, (start, end), stratum, grade in self._candidates(texts):
            if (
                grade >= thresholds.get(stratum, math.inf)
                and end > last_reported_end[row_idx]
            ):
                findings[row_idx].append(Secret("random", start, end, start))
                last_reported_end[row_idx] = end
        return [
            sorted(secrets, key=lambda secret: (secret.start, KINDS.index(secret.kind)))
            for secrets in findings
        ]


def p_value_to_grade(p_value: float) -> int:
    """Convert a p-value to a log-scale grade such that ``p_value <= 10 ** (-grade / 10)``."""
    return int(-_GRADES_PER_DECADE * math.log10(max(p_value, _MIN_P_VALUE)))


def benjamini_hochberg(
    grade_counts: Mapping[int, int], false_discovery_rate: float
) -> int | None:
    """Return the lowest significant grade given the number of tests per grade, or None if none is significant."""
    n_tests = sum(grade_counts.values())
    n_discoveries = 0
    threshold = None
    for grade in sorted(grade_counts, reverse=True):
        n_discoveries += grade_counts[grade]
        if (
            10 ** (-grade / _GRADES_PER_DECADE)
            <= false_discovery_rate * n_discoveries / n_tests
        ):
            threshold = grade
    return threshold


def _find_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) for every match, prefiltering rows with Arrow's linear-time regex engine."""
    regex = re.compile(pattern, re.ASCII)
    for row_idx in np.flatnonzero(pc.match_substring_regex(texts, pattern)).tolist():
        for match in regex.finditer(texts[row_idx].as_py()):
            yield row_idx, match


def _redact_text(text: str, secrets: list[Secret], placeholder: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted((secret.value_start, secret.end) for secret in secrets):
        if start > cursor or not parts:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
