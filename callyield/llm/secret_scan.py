"""Detect credentials using regex rules and token efficiency.

A subword vocabulary averages three to five characters per token on prose or code, but only one or two on random
strings. Digests and identifiers also tokenize poorly but are not secrets, so they are excluded before this check.
The scan is map-only and requires no shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callyield.llm.corpus import select_texts, unique_column_name, to_valid_text
from callyield.llm.spans import (
    SPAN_SCHEMA,
    SPAN_TYPE,
    Rule,
    Span,
    replace_spans,
    find_rule_spans,
    find_matching_texts,
)
from callyield.llm.subwords import TiktokenVocabulary

RANDOM_KIND = "random"
MASK = "[SECRET]"

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    Rule(
        "assign",
        ASSIGNMENT_PATTERN,
        ASSIGNMENT_PATTERN,
        lambda match: len(match[2]) >= 12,
    ),
    Rule("access", "AKIA[A-Z0-9]{14,}", "AKIA"),
    Rule("hex", "[0-9a-f]{16,}", "[0-9a-f]{16}"),
)

# Non-secret formats that tokenize poorly: numbers, digests, integrity hashes, UUIDs, ULIDs and delimited short words.
NON_SECRET_FORMAT = re.compile(
    r"""[0-9+/_-]+
    | (?:.*[/_-]|0x)? (?i: [0-9a-f]{32} | [0-9a-f]{40} | [0-9a-f]{56} | [0-9a-f]{64} | [0-9a-f]{96} | [0-9a-f]{128} )
    | (?:md5|sha1|sha256|sha384|sha512)-.*
    | (?:.*[/_-])? (?i: [0-9a-f]{8} (?:-[0-9a-f]{4}){3} -[0-9a-f]{12} )
    | 0[0-9A-HJKMNP-TV-Z]{25}
    | (?: [a-z]{1,12}+ [0-9]{0,2}+ (?:[/_-]|\Z) )++ | (?: [A-Z]{1,12}+ [0-9]{0,2}+ (?:[/_-]|\Z) )++""",
    re.VERBOSE,
)
# Labels that immediately precede a digest or embedded data.
NON_SECRET_LABEL = re.compile(
    r"""(?i)(?:\b(?:md5|sha-?\d+|checksum|digest|etag|commit)["':= ]+|;base64,)\Z"""
)
LABEL_LOOKBACK_CHARS = 16
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
READABLE_PART = re.compile(r"(?i)(?=.*[aeiouy])(?!.*[^aeiouy]{10})[a-z]{3,}")


@dataclass(frozen=True)
class TokenEfficiencySettings:
    """Flag key-like strings of at least ``min_length`` characters with under ``min_ratio`` characters per token."""

    rank_file: str = "byte_bpe_50k.tiktoken"
    min_length: int = 20
    min_ratio: float = 1.9


def find_secrets(
    docs: DataFrame, settings: TokenEfficiencySettings = TokenEfficiencySettings()
) -> DataFrame:
    """Return each document's ``doc_id``, secret ``spans`` sorted by start offset, and ``redacted`` text.

    ``assign``, ``access`` and ``hex`` spans come from ``RULES`` and may overlap. The token efficiency check adds
    ``random`` spans that those do not fully cover. Null or empty text yields no spans and an empty redacted string.
    Duplicate rows and null ids are preserved, other columns are ignored, and empty input yields empty output.
    """
    scanned_df = select_texts(docs).withColumn(
        "found", _scan_text(F.col("text"), settings)
    )
    return scanned_df.select(
        "doc_id", "found.spans", F.coalesce("found.redacted", "text").alias("redacted")
    )


def redact_secrets(
    docs: DataFrame, settings: TokenEfficiencySettings = TokenEfficiencySettings()
) -> DataFrame:
    """Mask secrets in ``text`` and update ``n_chars`` if present, preserving all rows and columns.

    Rows without secrets, including those with null text, are unchanged.
    """
    temp_col = unique_column_name(docs, "redacted")
    updates = {"text": F.coalesce(temp_col, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.coalesce(
            F.length(temp_col).cast(docs.schema["n_chars"].dataType), "n_chars"
        )
    return (
        docs.withColumn(temp_col, _scan_text(to_valid_text(), settings)["redacted"])
        .withColumns(updates)
        .drop(temp_col)
    )


def _scan_text(text: Column, settings: TokenEfficiencySettings) -> Column:
    """Return the spans and redacted text. The text is null if there are no spans, to avoid serializing it back."""
    vocabulary = TiktokenVocabulary(settings.rank_file)
    key_pattern = f"[A-Za-z0-9+/_-]{{{settings.min_length},}}={{0,2}}"

    def is_random(match: re.Match) -> bool:
        return not _is_non_secret(match) and len(
            match[0]
        ) < settings.min_ratio * _count_tokens(vocabulary, match[0])

    @F.arrow_udf(f"struct<spans: array<{SPAN_SCHEMA}>, redacted: string>")
    def scan_for_secrets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            spans_by_text = find_rule_spans(texts, RULES)
            for index, content in find_matching_texts(texts, key_pattern):
                covered = bytearray(len(content))
                for start, end, _ in spans_by_text[index]:
                    covered[start:end] = b"\x01" * (end - start)
                candidates = (
                    match
                    for match in re.finditer(key_pattern, content)
                    if 0 in covered[slice(*match.span())]
                )
                spans_by_text[index] += [
                    Span(*match.span(), RANDOM_KIND)
                    for match in candidates
                    if is_random(match)
                ]
            redacted = [
                (
                    replace_spans(
                        texts[index].as_py(),
                        [(start, end, MASK) for start, end, _ in spans],
                    )
                    if spans
                    else None
                )
                for index, spans in enumerate(spans_by_text)
            ]
            columns = [
                pa.array(map(sorted, spans_by_text), pa.list_(SPAN_TYPE)),
                pa.array(redacted, pa.string()),
            ]
            yield pa.StructArray.from_arrays(columns, ["spans", "redacted"])

    return scan_for_secrets(text)


def _count_tokens(
    vocabulary: TiktokenVocabulary, text: str, chunk_size: int = 1024
) -> int:
    """Count tokens in chunks, because BPE merging is quadratic in the length of an unbroken string."""
    return sum(
        len(vocabulary.encode(text[start : start + chunk_size]))
        for start in range(0, len(text), chunk_size)
    )


def _is_non_secret(match: re.Match) -> bool:
    label_match = NON_SECRET_LABEL.search(
        match.string, max(0, match.start() - LABEL_LOOKBACK_CHARS), match.start()
    )
    return bool(
        label_match or NON_SECRET_FORMAT.fullmatch(match[0])
    ) or _is_readable_name(match[0])


def _is_readable_name(text: str) -> bool:
    """Return whether the text looks like a word, path or identifier, based on average part length and readability."""
    parts = NAME_PART.findall(text)
    n_letters = sum(len(part) for part in parts if not part.isdigit())
    n_readable_letters = sum(
        len(part) for part in parts if READABLE_PART.fullmatch(part)
    )
    return (
        sum(map(len, parts)) >= 3 * len(parts) and n_readable_letters >= 0.7 * n_letters
    )
