"""Find, format and replace text spans. Offsets are zero-based code point indices, and end offsets are exclusive."""

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN_TYPE = pa.struct(
    [("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]
)
SPAN_SCHEMA = "struct<start: int, end: int, kind: string>"


class Span(NamedTuple):
    """A character range in a text, labelled with the kind of match."""

    start: int
    end: int
    kind: str


@dataclass(frozen=True)
class Rule:
    """A regex rule that finds leftmost non-overlapping matches. Those rejected by ``accepts`` are dropped, not retried.

    ``clue`` is a prefilter pattern that must occur in every text with an accepted match. Arrow evaluates it in linear
    time, so Python processes only the few texts that pass.
    """

    kind: str
    pattern: str
    clue: str
    accepts: Callable[[re.Match], bool] = bool


def find_matching_texts(texts: pa.Array, pattern: str) -> Iterable[tuple[int, str]]:
    """Return (index, text) pairs for the texts that contain the pattern."""
    indices = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    return ((index, texts[index].as_py()) for index in indices.to_pylist())


def find_rule_spans(texts: pa.Array, rules: Sequence[Rule]) -> list[list[Span]]:
    """Return the matching spans for each text, in rule order."""
    spans_by_text = [[] for _ in range(len(texts))]
    for rule in rules:
        finditer = re.compile(rule.pattern, re.ASCII).finditer
        for index, text in find_matching_texts(texts, rule.clue):
            spans_by_text[index] += [
                Span(*match.span(), rule.kind)
                for match in finditer(text)
                if rule.accepts(match)
            ]
    return spans_by_text


def replace_spans(text: str, replacements: Iterable[tuple[int, int, str]]) -> str:
    """Replace each (start, end) span in the text. Overlapping spans are merged and use the first span's replacement."""
    parts, cursor = [], 0
    for start, end, replacement in sorted(replacements):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def format_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Format spans of the given kinds as comma-separated ``kind:start:end``, sorted by start, then ``kinds`` order."""

    def to_sortable_entry(span: Column) -> Column:
        rank = F.array_position(F.lit(list(kinds)), span.kind)
        return F.struct(
            span.start,
            rank,
            F.concat_ws(":", span.kind, span.start, span.end).alias("entry"),
        )

    selected_spans = F.filter(spans, lambda span: span.kind.isin(*kinds))
    return F.array_join(
        F.sort_array(F.transform(selected_spans, to_sortable_entry))["entry"], ","
    )


def count_spans(spans: Column, kind: str) -> Column:
    """Count the spans of the given kind."""
    return F.size(F.filter(spans, lambda span: span.kind == kind)).cast("long")
