"""Utilities for matching, formatting and masking sensitive text spans."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, transform

SPANS_TYPE = "array<struct<start: long, end: long, kind: string>>"
_ARROW_SPANS = pa.list_(
    pa.struct({"start": pa.int64(), "end": pa.int64(), "kind": pa.string()})
)


class Span(NamedTuple):
    """A half-open range of code points, labelled with the kind of data it contains."""

    start: int
    end: int
    kind: str


@dataclass(frozen=True)
class Pattern:
    """A rule selecting the leftmost, non-overlapping matches of `expression` that pass `accept`.

    `hint` is a cheap prefilter regex that rules out most texts in one pass. Every match of
    `expression` must contain a match of `hint`.
    """

    kind: str
    expression: str
    hint: str
    accept: Callable[[regex.Match], bool] = bool


def match_patterns(texts: pa.Array, patterns: Sequence[Pattern]) -> list[list[Span]]:
    """Return the matching spans for each text, in pattern order."""
    spans = [[] for _ in range(len(texts))]
    for pattern in patterns:
        expression = regex.compile(pattern.expression, regex.ASCII)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern.hint)
        ).to_pylist():
            matches = filter(pattern.accept, expression.finditer(texts[row].as_py()))
            spans[row] += [Span(*match.span(), pattern.kind) for match in matches]
    return spans


def with_additions(spans: list[Span], additions: list[Span]) -> list[Span]:
    """Return `spans` plus any `additions` they do not fully cover, stably sorted by start."""
    if spans and additions:
        covered = bytearray(max(span.end for span in spans + additions))
        for start, end, _ in spans:
            covered[start:end] = b"\1" * (end - start)
        additions = [span for span in additions if 0 in covered[span.start : span.end]]
    return sorted(spans + additions, key=lambda span: span.start)


def spans_to_arrow(spans: list[list[Span]]) -> pa.Array:
    """Convert per-text span lists to an Arrow array matching `SPANS_TYPE`."""
    return pa.array(spans, _ARROW_SPANS)


def masked(texts: pa.Array, spans: list[list[Span]]) -> pa.Array:
    """Replace each span with `[KIND]`, merging overlaps. Return null for texts with no spans."""

    def mask_text(text: str, text_spans: list[Span]) -> str:
        parts, cursor = [], 0
        for start, end, kind in text_spans:
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    results = [
        mask_text(text.as_py(), text_spans) if text_spans else None
        for text, text_spans in zip(texts, spans)
    ]
    return pa.array(results, pa.string())


def filter_spans_by_kind(spans: Column | str, *kinds: str) -> Column:
    """Filter an array column of spans to the given `kinds`."""
    return F.filter(spans, lambda span: span.kind.isin(*kinds))


def format_spans(spans: Column | str) -> Column:
    """Format an array column of spans as a comma-separated string of `kind:start:end` entries."""
    entries = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return concat_ws(",", entries)
