"""Detect benchmark contamination in training documents with winnowing, using only Spark built-in functions.

Winnowing selects the minimum of every w consecutive k-gram hashes as a fingerprint. Two texts that share k + w - 1
consecutive words therefore share a fingerprint at the same offset in that passage (Schleimer, Wilkerson and Aiken,
2003). Documents are joined to the benchmark on fingerprint, each candidate match is extended in both directions and
verified word by word, and verified matches are merged into spans. No shared window is missed, and hash collisions
cause no false positives.
"""

import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callyield.llm.corpus import (
    index_array,
    row_key,
    materialize,
    to_valid_text,
    drop_by_row_key,
)
from callyield.operators.frames import with_pushdown_barrier
from callyield.operators.joins import salted_join

SEPARATORS = "".join(
    char for char in map(chr, range(128)) if not char.isalnum() and char != " "
)
POSITION_BITS = 31
POSITION_MASK = (1 << POSITION_BITS) - 1
HASH_FILTER_MASK = (1 << 24) - 1
MAX_BROADCAST_BYTES = 32 << 20
ROW_BYTES = 64


@dataclass(frozen=True)
class WinnowingSettings:
    """Settings for matching any ``window`` consecutive words of a benchmark item using hashes of ``gram`` words."""

    window: int = 10
    gram: int = 5

    def __post_init__(self) -> None:
        if not 1 <= self.gram <= self.window:
            raise ValueError("gram must be at least 1 and at most window")

    def reaches(self, lengths: list[int]) -> dict[int, int]:
        """Map each k-gram size in use to the largest w that guarantees a fingerprint in windows of these lengths."""
        min_length = min(
            (length for length in lengths if length >= self.gram), default=self.window
        )
        return {length: 1 for length in lengths if length < self.gram} | {
            self.gram: min_length - self.gram + 1
        }


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: WinnowingSettings = WinnowingSettings(),
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words``, contaminated ``spans`` and matching benchmark ``item_ids``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. An item shorter than the
    window must match in full. Spans are zero-based, end-exclusive word ranges that are never overlapping or adjacent.
    Item ids are distinct sorted strings; an item with a null id produces spans but is not listed.

    Null and empty texts have no words in either input. Duplicate documents and null ids each produce an output row,
    duplicate items count once, and other columns are ignored. An empty benchmark produces no matches.
    """
    windows, winnow_widths = _benchmark_windows(benchmark, settings)
    candidates = materialize(_hits(docs, windows, winnow_widths, settings.window))
    matches = (
        _find_occurrences(candidates.dropna(subset="fingerprint"), windows)
        .groupBy("key")
        .agg(
            F.collect_set(F.struct("start", "end")).alias("windows"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    matched_positions = F.flatten(
        F.transform("windows", lambda window: F.sequence(window.start, window.end - 1))
    )
    merged = with_pushdown_barrier(
        matches, hit=F.sort_array(F.array_distinct(matched_positions))
    )
    doc_lengths = candidates.dropna(subset="n_words").select("key", "n_words")
    return doc_lengths.join(
        merged.select(
            "key", _consecutive_runs(F.col("hit")).alias("spans"), "item_ids"
        ),
        "key",
        "left",
    ).select(
        "key.doc_id",
        "n_words",
        *(F.coalesce(name, F.array()).alias(name) for name in ("spans", "item_ids"))
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: WinnowingSettings = WinnowingSettings(),
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a match, preserving all columns."""
    windows, winnow_widths = _benchmark_windows(benchmark, settings)
    candidates = materialize(
        _hits(docs, windows, winnow_widths, settings.window).dropna(
            subset="fingerprint"
        )
    )
    return drop_by_row_key(
        docs, _find_occurrences(candidates, windows).select("key").distinct()
    )


def _benchmark_windows(
    benchmark: DataFrame, settings: WinnowingSettings
) -> tuple[DataFrame, dict[int, int]]:
    """Return the materialized, fingerprinted benchmark windows and the winnowing width for each k-gram size."""
    items = with_pushdown_barrier(
        benchmark.select(F.col("item_id").cast("string"), "text"), words=_split_words()
    )
    items = items.where(F.size("words") > 0).withColumn(
        "length", F.least(F.size("words"), F.lit(settings.window))
    )
    winnow_widths = settings.reaches(
        [row.length for row in items.select("length").distinct().collect()]
    )
    return materialize(_anchored_windows(items, winnow_widths)), winnow_widths


def _find_occurrences(candidates: DataFrame, windows: DataFrame) -> DataFrame:
    """Verify materialized candidates, returning ``key``, ``start``, ``end`` and ``item_id`` for each window match."""
    row_bytes = F.octet_length(F.concat_ws("", "item_id", "phrase")) + ROW_BYTES
    if (windows.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES:
        joined = candidates.join(F.broadcast(windows), "fingerprint")
    else:
        joined = salted_join(candidates, windows, "fingerprint", "key")

    start = F.col("position") - F.col("lead")
    candidate_words = F.when(
        start >= 0,
        F.slice("context", start - F.col("context_start") + 1, F.col("length")),
    )
    verified = joined.where(F.array_join(candidate_words, " ") == F.col("phrase"))
    return verified.select(
        "key", start.alias("start"), (start + F.col("length")).alias("end"), "item_id"
    )


def _anchored_windows(items: DataFrame, winnow_widths: dict[int, int]) -> DataFrame:
    """Return each item's windows with a ``fingerprint`` that any matching text shares and its word offset ``lead``."""
    starts = index_array(F.size("words") - F.col("length") + 1)
    slices = F.transform(
        starts, lambda start: F.slice("words", start + 1, F.col("length"))
    )
    windows = items.select(
        "item_id", "length", F.explode(slices).alias("words")
    ).distinct()
    anchor = F.lit(None)
    for gram, width in sorted(winnow_widths.items()):
        first_fingerprint = _least(_gram_hashes(F.col("hashes"), gram, F.lit(0), width))
        anchor = F.when(F.col("length") >= gram, first_fingerprint).otherwise(anchor)
    anchored = _with_word_hashes(windows).withColumn("anchor", anchor)
    return anchored.select(
        "item_id",
        "length",
        F.array_join("words", " ").alias("phrase"),
        F.shiftright("anchor", POSITION_BITS).alias("fingerprint"),
        F.col("anchor").bitwiseAND(POSITION_MASK).cast("int").alias("lead"),
    )


def _hits(
    docs: DataFrame, windows: DataFrame, winnow_widths: dict[int, int], window_size: int
) -> DataFrame:
    """Return the document fingerprints that may match the benchmark, each with its surrounding words.

    The prefilter holds only the low 24 bits of the benchmark fingerprints, which bounds the broadcast size. Texts are
    therefore never shuffled, and words are copied only for rows that pass the filter. Exactly one row per document
    carries ``n_words``; if that row fails the filter, it is kept with a null fingerprint.
    """
    tokenized = with_pushdown_barrier(
        docs.select(row_key().alias("key"), "text"), words=_split_words()
    ).drop("text")
    # Explode to one row per word so winnowing uses codegen; Spark would interpret it inside a higher-order function.
    exploded = _with_word_hashes(tokenized).select(
        "*", F.explode_outer(index_array(F.size("words"))).alias("start")
    )
    fingerprints = F.array(
        *(
            _winnow_fingerprint(F.col("hashes"), gram, F.col("start"), width)
            for gram, width in winnow_widths.items()
        )
    )
    winnowed = exploded.select("key", "words", "start", fingerprints.alias("kept"))
    anchors = winnowed.select("*", F.posexplode_outer("kept").alias("place", "anchor"))

    fingerprint = F.shiftright("anchor", POSITION_BITS)
    position = F.col("anchor").bitwiseAND(POSITION_MASK).cast("int")
    hash_filter = windows.select(
        F.col("fingerprint").bitwiseAND(HASH_FILTER_MASK).alias("mesh")
    ).distinct()
    context_start = F.greatest(position - max(winnow_widths.values()) + 1, F.lit(0))
    joined = anchors.join(
        F.broadcast(hash_filter),
        fingerprint.bitwiseAND(HASH_FILTER_MASK) == F.col("mesh"),
        "left",
    )
    is_candidate = F.isnotnull("mesh")
    is_first_row = (F.coalesce("start", F.lit(0)) == 0) & (F.col("place") == 0)
    return joined.where(is_candidate | is_first_row).select(
        "key",
        F.when(is_first_row, F.size("words")).cast("long").alias("n_words"),
        F.when(is_candidate, fingerprint).alias("fingerprint"),
        position.alias("position"),
        context_start.alias("context_start"),
        F.when(
            is_candidate,
            F.slice("words", context_start + 1, position - context_start + window_size),
        ).alias("context"),
    )


def _split_words() -> Column:
    """Split text into lowercase words.

    Lowercasing visits every character anyway, so the same pass maps separators to spaces, avoiding a regex split.
    """
    spaces = " " * len(SEPARATORS)
    normalized = F.translate(
        to_valid_text(),
        string.ascii_uppercase + SEPARATORS,
        string.ascii_lowercase + spaces,
    )
    return F.array_remove(F.split(normalized, " "), "")


def _with_word_hashes(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "hashes", F.transform("words", lambda word: F.xxhash64(word))
    )


def _gram_hashes(
    word_hashes: Column, gram: int, start: Column, count: int
) -> list[Column]:
    """Return packed hashes for ``count`` k-grams beginning at ``start``, with null for any that are out of bounds.

    The hash is in the high bits and the position in the low bits, so taking the minimum breaks ties by leftmost
    position. The hash is the XOR of the word hashes, each shifted by its offset in the k-gram, so no word is hashed
    twice.
    """
    hashes = [F.get(word_hashes, start + offset) for offset in range(count + gram - 1)]

    def hash_gram(index: int) -> Column:
        shifted = (
            F.shiftrightunsigned(hashes[index + offset], offset)
            for offset in range(gram)
        )
        digest = reduce(lambda left, right: left.bitwiseXOR(right), shifted)
        return F.shiftleft(digest, POSITION_BITS).bitwiseOR(start + index)

    return [hash_gram(index) for index in range(count)]


def _winnow_fingerprint(
    word_hashes: Column, gram: int, start: Column, width: int
) -> Column:
    """Return the minimum of the ``width`` k-gram hashes beginning at ``start``.

    The result is null if fewer k-grams remain or the previous position selected the same fingerprint.
    """
    previous_hash, *gram_hashes = _gram_hashes(word_hashes, gram, start - 1, width + 1)
    if width == 1:
        return gram_hashes[0]
    is_new = (_least(gram_hashes) != _least([previous_hash, *gram_hashes[:-1]])) | (
        start == 0
    )
    return F.when(is_new & gram_hashes[-1].isNotNull(), _least(gram_hashes))


def _least(values: list[Column]) -> Column:
    return F.least(*values) if len(values) > 1 else values[0]


def _consecutive_runs(positions: Column) -> Column:
    """Merge a sorted array of distinct positions into maximal consecutive spans."""
    starts = F.filter(
        positions,
        lambda position, index: ~F.get(positions, index - 1).eqNullSafe(position - 1),
    )
    inclusive_ends = F.filter(
        positions,
        lambda position, index: ~F.get(positions, index + 1).eqNullSafe(position + 1),
    )
    return F.zip_with(
        starts,
        inclusive_ends,
        lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
    )
