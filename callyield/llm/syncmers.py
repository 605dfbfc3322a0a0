"""Document fingerprints from closed syncmers, with built-in functions only.

A k-mer is a closed syncmer if the least of its inner s-mers is its first or its last (Edgar, 2021). The choice depends
on the k-mer alone, so an edit elsewhere never takes an anchor away, and of any k - s consecutive k-mers one is chosen.
An anchor is one number: 32 bits of the k-mer's hash above the position of its first symbol.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callyield.llm.corpus import index_array, select_texts, unique_column_name
from callyield.operators.frames import with_pushdown_barrier

POSITION_BITS = 32
POSITION_MASK = (1 << 31) - 1
OTHER_SIDE_FLAG = 1 << 31

# Thai, Lao, kana and ideographs are written without spaces, so each of their characters is a symbol.
UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0EFF}\x{2E80}-\x{9FFF}"
WORD_PATTERN = rf"[^\x00-\x20{UNSPACED_SCRIPT_RANGES}]+|[{UNSPACED_SCRIPT_RANGES}]"
CHARACTER_PATTERN = r"(?s)."


@dataclass(frozen=True)
class SyncmerSettings:
    """K-mers of ``k`` symbols with inner parts of ``s``; ``symbol`` is a pattern. About 2 in k - s + 1 are kept."""

    k: int = 8
    s: int = 2
    symbol: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if not 1 <= self.s < self.k:
            raise ValueError("s must be at least 1 and less than k")


def fingerprint_documents(
    docs: DataFrame, settings: SyncmerSettings = SyncmerSettings()
) -> DataFrame:
    """Per document: ``doc_id``, its ``anchors`` in text order and its ``fingerprint``.

    A text without a syncmer, be it short, empty or null, has the hash of all of it as its only anchor. A tie for the
    least s-mer counts for the edge. Repeated rows and null ids each get their row; other columns are ignored, and no
    rows give no rows.
    """
    anchored = with_anchors(select_texts(docs), "text", "anchors", settings)
    return anchored.select(
        "doc_id",
        "anchors",
        hashes_to_hex(hash_set(F.col("anchors"))).alias("fingerprint"),
    )


def with_anchors(
    rows: DataFrame, text: str, name: str, settings: SyncmerSettings = SyncmerSettings()
) -> DataFrame:
    """Add, under ``name``, the anchors of a text column without nulls."""
    steps = [
        unique_column_name(rows, f"{name}_{step}")
        for step in ("symbols", "inner", "chosen")
    ]
    symbols, inner, chosen = map(F.col, steps)
    last = settings.k - settings.s

    def inner_hash(start: Column) -> Column:
        return F.xxhash64(*(symbols[start + step] for step in range(settings.s)))

    def is_closed(start: Column) -> Column:
        edge = F.least(inner[start], inner[start + last])
        return reduce(
            and_, (edge <= inner[start + step] for step in range(1, last)), F.lit(True)
        )

    def anchor(start: Column) -> Column:
        tiles = (
            inner[start + step] for step in sorted({*range(0, last, settings.s), last})
        )
        return F.shiftleft(F.xxhash64(*tiles), POSITION_BITS).bitwiseOR(start)

    # Each step is named twice by the next, which keeps Catalyst from copying it into a lambda. A later filter on the
    # anchors would do so all the same, and take cubic time, were they not computed once.
    worked = (
        rows.withColumn(steps[0], F.regexp_extract_all(text, F.lit(settings.symbol), 0))
        .withColumn(
            steps[1],
            F.transform(index_array(F.size(symbols) - settings.s + 1), inner_hash),
        )
        .withColumn(steps[2], F.filter(index_array(F.size(inner) - last), is_closed))
    )
    whole = F.array(F.shiftleft(F.xxhash64(text), POSITION_BITS))
    anchors = F.when(F.size(chosen) > 0, F.transform(chosen, anchor)).otherwise(whole)
    return with_pushdown_barrier(worked, **{name: anchors}).drop(*steps)


def hash_set(anchors: Column) -> Column:
    """The distinct hashes of the anchors, in ascending order."""
    return F.sort_array(F.array_distinct(F.transform(anchors, _anchor_hash)))


def hashes_to_hex(hashes: Column) -> Column:
    """A ``hash_set`` as text: eight hexadecimal digits for each."""
    return F.lower(
        F.array_join(
            F.transform(hashes, lambda value: F.lpad(F.hex(value), 8, "0")), ""
        )
    )


def jaccard_similarity(hashes: Column, other: Column) -> Column:
    """The Jaccard similarity of two ``hash_set`` values."""
    either = F.size(F.array_union(hashes, other))
    return (F.size(hashes) + F.size(other) - either) / either


def match_anchors(anchors: Column, other: Column) -> Column:
    """Where two texts agree: ``position`` and ``other_position`` of each shared k-mer, by position.

    A k-mer that occurs several times gives one match, of its last occurrence with the other text's first.
    """
    both = F.sort_array(
        F.concat(
            anchors,
            F.transform(other, lambda anchor: anchor.bitwiseOR(OTHER_SIDE_FLAG)),
        )
    )

    def neighbours(merged: Column) -> Column:
        def crosses(place: Column) -> Column:
            return (
                F.shiftrightunsigned(
                    merged[place].bitwiseXOR(merged[place + 1]), POSITION_BITS - 1
                )
                == 1
            )

        def match(place: Column) -> Column:
            here = anchor_position(merged[place])
            there = anchor_position(merged[place + 1])
            return F.struct(here.alias("position"), there.alias("other_position"))

        return F.sort_array(
            F.transform(F.filter(index_array(F.size(merged) - 1), crosses), match)
        )

    return F.transform(F.array(both), neighbours)[0]


def anchor_position(anchor: Column) -> Column:
    """The number of symbols before an anchor."""
    return anchor.bitwiseAND(POSITION_MASK).cast("int")


def _anchor_hash(anchor: Column) -> Column:
    return F.shiftrightunsigned(anchor, POSITION_BITS)
