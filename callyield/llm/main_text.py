"""Extract the main text of web pages by removing each host's template boilerplate.

A host's pages are concatenated as streams of words and block tags, and a suffix array finds the long n-grams shared by
many pages. Text covered by those n-grams is boilerplate, and the unique runs are kept. Boilerplate that varies between
pages, such as ads and reader comments, is identified by its markup. A block is never dropped based on position alone,
because an unlabeled comment is indistinguishable from another section of the article.

Large hosts are split into shards. An n-gram that meets the host's page threshold must meet the proportional threshold
in at least one shard, so the per-shard suffix arrays yield every such n-gram as a candidate. Candidates are then
counted across all shards. The result is the same as with one suffix array for the whole host.

A host may have any number of templates, each used on a small fraction of its pages and possibly only once per shard.
N-grams outside marked articles are therefore also aggregated across shards to find those that recur on pages with
distinct texts.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callyield.llm.arrays import (
    changes,
    combine_hashes,
    find,
    sizes_to_offsets,
    pack_arrays,
    concat_ranges,
    occurrence_indices,
    find_runs,
    unpack_arrays,
)
from callyield.llm.corpus import skew_safe_join, index_array, materialize, to_valid_text
from callyield.llm.html_blocks import Zone, extract_blocks
from callyield.llm.suffix_array import repeats
from callyield.llm.words import hash_strings, split_on_whitespace

PARSED_SCHEMA = "host long, page_id long, url string, lot long, blocks binary, repeat long, flags binary"
SHARD_BYTES = 4 << 20
PAGE_BYTES = 256
MIN_SHARD_PAGES = 8
HOST_PATTERN = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
BLOCK_COVERAGE_THRESHOLD = 2 / 3

# A block's flags hold its zone, plus LINKED_FLAG if it is mostly link text.
LINKED_FLAG = 4


@dataclass(frozen=True)
class TemplateSettings:
    """Thresholds for classifying an n-gram of ``length`` tokens as part of a host's template.

    Where the markup does not identify the article, the n-gram must appear on at least a ``share`` fraction of the
    host's pages and on at least ``pages`` pages. Articles quote and copy each other, so ``strict_share`` and
    ``strict_pages`` apply inside a marked article.

    Outside marked articles, an n-gram also qualifies if it appears on pages with at least ``texts`` distinct texts,
    regardless of host size. A page made up mostly of such n-grams is treated as a near-duplicate and keeps them.
    """

    length: int = 8
    share: float = 0.3
    pages: int = 2
    strict_share: float = 0.9
    strict_pages: int = 10
    texts: int = 5

    def __post_init__(self) -> None:
        if self.length < 2 or not (
            0 <= self.share <= self.strict_share
            and 2 <= self.pages <= self.strict_pages
        ):
            raise ValueError(
                "length and pages must be 2 or more, and the strict figures no lower than the others"
            )
        if self.texts < 2:
            raise ValueError("texts must be 2 or more")

    def needed(self, host_pages: int) -> tuple[int, int]:
        """Return the standard and strict minimum page counts for a host of this size."""
        min_pages = max(self.pages, math.ceil(self.share * host_pages))
        return min_pages, max(
            self.strict_pages, math.ceil(self.strict_share * host_pages)
        )


def extract_main_text(
    pages: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` for each input row of (``page_id``, ``url``, ``html``).

    Character references are decoded, whitespace is collapsed, and blocks are joined in document order with one space.
    Null or empty HTML produces empty text, and malformed markup is parsed on a best-effort basis. Pages without a
    parsable host are treated as one host. Removing repeated text never drops most of a marked article, so duplicate
    pages keep their text. Duplicate rows and null ids each count as a page and produce an output row. Other columns are
    ignored, and empty input produces empty output.
    """

    def find_candidates(shard: pa.Table) -> pa.Table:
        host, n_shards, host_pages = (
            shard[name][0].as_py() for name in ("host", "shards", "host_pages")
        )
        stream = _TokenStream(shard, settings.length)
        min_pages = math.ceil(settings.needed(host_pages)[0] / n_shards)
        grams = stream.grams[
            repeats(stream.words.codes, stream.owners, settings.length, min_pages)
        ]
        return _build_gram_table(grams, host=host, shards=n_shards)

    def count_pages(shard: pa.Table, shard_candidates: pa.Table) -> pa.Table:
        grams = np.sort(shard_candidates["gram"].to_numpy())
        if not len(shard) or not len(grams):
            return _build_gram_table(grams[:0], host=0, shards=0, pages=0)
        n_pages = _TokenStream(shard, settings.length).pages_with(grams)
        return _build_gram_table(
            grams,
            host=shard["host"][0].as_py(),
            shards=shard["shards"][0].as_py(),
            pages=n_pages,
        )

    def emit_gram_text_pairs(shard: pa.Table) -> pa.Table:
        grams, text_hashes = _TokenStream(shard, settings.length).witnesses(
            settings.texts
        )
        return _build_gram_table(
            grams,
            host=shard["host"][0].as_py(),
            shard=shard["shard"][0].as_py(),
            text=text_hashes,
        )

    def remove_boilerplate(shard: pa.Table, gram_counts: pa.Table) -> pa.Table:
        texts = []
        if len(shard):
            stream = _TokenStream(shard, settings.length)
            thresholds = settings.needed(shard["host_pages"][0].as_py())
            grams, n_pages, n_texts = (
                gram_counts[name].fill_null(0).to_numpy()
                for name in ("gram", "pages", "texts")
            )
            masks = (
                *(n_pages >= min_pages for min_pages in thresholds),
                n_texts >= settings.texts,
            )
            texts = stream.unique_texts(
                *(stream.covered(np.sort(grams[mask])) for mask in masks)
            )
        return shard.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )

    def replicate_to_shards(per_host: DataFrame) -> DataFrame:
        return per_host.withColumn(
            "shard", F.explode(index_array(F.col("shards")))
        ).drop("shards")

    def cogroup_with_shards(per_shard: DataFrame):
        return shards.cogroup(per_shard.groupBy("host", "shard"))

    shards = _parse_and_shard_pages(pages).groupBy("host", "shard")
    candidates = shards.applyInArrow(
        find_candidates, "gram long, host long, shards long"
    ).distinct()
    partial_counts = cogroup_with_shards(replicate_to_shards(candidates)).applyInArrow(
        count_pages, "gram long, host long, shards long, pages long"
    )
    page_counts = partial_counts.groupBy("gram", "host", "shards").agg(
        F.sum("pages").alias("pages")
    )
    text_counts = (
        shards.applyInArrow(
            emit_gram_text_pairs, "gram long, host long, shard long, text long"
        )
        .groupBy("gram", "host")
        .agg(
            F.size(F.collect_set("text")).alias("texts"),
            F.collect_set("shard").alias("shards"),
        )
        .where(F.col("texts") >= settings.texts)
        .select("gram", "host", "texts", F.explode("shards").alias("shard"))
    )
    repeated_grams = replicate_to_shards(page_counts).unionByName(
        text_counts, allowMissingColumns=True
    )
    return cogroup_with_shards(repeated_grams).applyInArrow(
        remove_boilerplate, "page_id long, url string, text string"
    )


def _parse_and_shard_pages(pages: DataFrame) -> DataFrame:
    """Return each page's shard, its ``blocks`` as compressed lines of tag and text, and one ``flags`` byte per block.

    Pages are sharded by a hash of the whole row and its occurrence index, so duplicate ids, URLs or content cannot
    cause skew.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        seen = Counter()
        for batch in batches:
            compressed_pages, flags, block_counts = [], [], []
            for html in batch["html"]:
                blocks = extract_blocks(html.as_py())
                compressed_pages.append(
                    compress(
                        "".join(
                            f"<{block.tag}> {block.text}\n" for block in blocks
                        ).encode()
                    )
                )
                flags += [block.zone + LINKED_FLAG * block.linked for block in blocks]
                block_counts.append(len(blocks))
            parsed = batch.drop_columns("html").append_column(
                "blocks", pa.array(compressed_pages, pa.binary())
            )
            parsed = parsed.append_column(
                "repeat", pa.array(occurrence_indices(batch["lot"].to_pylist(), seen))
            )
            yield parsed.append_column(
                "flags",
                pack_arrays(np.array(flags, np.uint8), sizes_to_offsets(block_counts)),
            )

    pages_with_host = pages.select(
        F.xxhash64(
            F.lower(F.regexp_extract(to_valid_text("url"), HOST_PATTERN, 1))
        ).alias("host"),
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        to_valid_text("html").alias("html"),
    )
    # Cap the shard count: in a shard of only one or two pages, every n-gram would become a candidate.
    shards_by_size = F.sum(F.octet_length("html") + PAGE_BYTES) / SHARD_BYTES
    n_shards = F.ceil(F.least(shards_by_size, F.count("*") / MIN_SHARD_PAGES))
    host_stats = materialize(
        pages_with_host.groupBy("host").agg(
            F.count("*").alias("host_pages"), n_shards.alias("shards")
        )
    )
    parsed = pages_with_host.withColumn(
        "lot", F.xxhash64("page_id", "url", "html")
    ).mapInArrow(parse, PARSED_SCHEMA)
    joined = skew_safe_join(
        parsed.withColumn("lot", F.xxhash64("lot", "repeat")), host_stats, "host", "lot"
    )
    return joined.withColumn("shard", F.pmod("lot", "shards")).drop("lot", "repeat")


class _TokenStream:
    """A shard's pages as one stream of tokens. Each block is its tag followed by its words."""

    def __init__(self, shard: pa.Table, length: int):
        decompress = zstandard.ZstdDecompressor().decompress
        lines = b"".join(map(decompress, shard["blocks"].to_pylist())).split(b"\n")[:-1]
        blocks_per_page = pc.binary_length(shard["flags"]).to_numpy()
        self._lines, self._length = lines, length
        self._flags = unpack_arrays(shard["flags"], np.uint8)
        self._first_blocks = sizes_to_offsets(blocks_per_page)
        self.words = split_on_whitespace(pa.array(lines, pa.binary()))
        self.owners = np.repeat(
            np.repeat(np.arange(len(shard)), blocks_per_page), self.words.sizes
        )
        hashes = self.words.hashes[self.words.codes]
        n_grams = max(len(self.owners) - length + 1, 0)
        self.grams = combine_hashes(
            hashes[offset : offset + n_grams] for offset in range(length)
        )
        self._within_page = self.owners[:n_grams] == self.owners[length - 1 :]

    def pages_with(self, grams: np.ndarray) -> np.ndarray:
        """Count the pages containing each n-gram in the sorted ``grams`` array."""
        gram_indices = find(grams, self.grams)
        starts = np.flatnonzero((gram_indices >= 0) & self._within_page)
        gram_page_pairs = np.sort(gram_indices[starts] << 32 | self.owners[starts])
        return np.bincount(
            gram_page_pairs[changes(gram_page_pairs)] >> 32, minlength=len(grams)
        )

    def covered(self, grams: np.ndarray) -> np.ndarray:
        """Return a mask of the tokens covered by any n-gram in the sorted ``grams`` array."""
        starts = np.flatnonzero((find(grams, self.grams) >= 0) & self._within_page)
        token_mask = np.zeros(len(self.owners), bool)
        for offset in range(self._length):
            token_mask[starts + offset] = True
        return token_mask

    def witnesses(self, max_texts: int) -> tuple[np.ndarray, np.ndarray]:
        """Pair each n-gram outside marked articles with up to ``max_texts`` distinct text hashes of its pages."""
        article_prefix_sums = sizes_to_offsets(
            np.repeat(self._flags % LINKED_FLAG == Zone.ARTICLE, self.words.sizes)
        )
        starts = np.flatnonzero(
            (
                article_prefix_sums[self._length :]
                == article_prefix_sums[: len(self.grams)]
            )
            & self._within_page
        )
        line_hashes = hash_strings(pa.array(self._lines, pa.binary()))
        page_hashes = np.array(
            [line_hashes[blocks].sum() for _, blocks in self._candidates()], np.int64
        )
        grams = self.grams[starts]
        text_hashes = page_hashes[self.owners[starts]]
        order = np.lexsort((text_hashes, grams))
        order = order[changes(grams[order], text_hashes[order])]
        run_starts, run_lengths = find_runs(grams[order])
        order = order[concat_ranges(run_starts, run_lengths.clip(max=max_texts))]
        return grams[order], text_hashes[order]

    def unique_texts(
        self, standard: np.ndarray, strict: np.ndarray, recurring: np.ndarray
    ) -> list[str]:
        """Return each page's main text, given token masks for the standard, strict and distinct-text thresholds."""
        offsets = self.words.offsets
        sizes = self.words.sizes
        is_link = self._flags >= LINKED_FLAG
        combined = strict | recurring
        standard_coverage, strict_coverage, combined_coverage = (
            np.diff(sizes_to_offsets(mask)[offsets]) / sizes
            for mask in (standard, strict, combined)
        )
        texts = []
        for zone, blocks in self._candidates():
            retained, token_mask, coverage = (
                blocks[strict_coverage[blocks] < BLOCK_COVERAGE_THRESHOLD],
                strict,
                strict_coverage,
            )
            if (
                zone != Zone.UNMARKED
                and 2 * sizes[retained].sum() < sizes[blocks].sum()
            ):
                texts.append(
                    " ".join(
                        self._lines[block].partition(b" ")[2].decode()
                        for block in blocks
                    )
                )
                continue
            if zone != Zone.ARTICLE:
                retained = retained[~is_link[retained]]
                body_indices = np.flatnonzero(
                    standard_coverage[retained] < BLOCK_COVERAGE_THRESHOLD
                )
                retained = (
                    retained[body_indices[0] : body_indices[-1] + 1]
                    if len(body_indices)
                    else retained
                )
                if (
                    2 * sizes[retained] @ combined_coverage[retained]
                    <= sizes[retained].sum()
                ):
                    retained, token_mask, coverage = (
                        retained[
                            combined_coverage[retained] < BLOCK_COVERAGE_THRESHOLD
                        ],
                        combined,
                        combined_coverage,
                    )
            texts.append(
                " ".join(
                    self._unique_runs(block, token_mask, coverage[block])
                    for block in retained
                )
            )
        return texts

    def _candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each page's most likely main-text zone and the indices of the blocks in it."""
        zones = self._flags % LINKED_FLAG
        for start, end in zip(self._first_blocks, self._first_blocks[1:]):
            zone = zones[start:end].max(initial=Zone.UNMARKED)
            yield zone, start + np.flatnonzero(zones[start:end] == zone)

    def _unique_runs(self, block: int, token_mask: np.ndarray, coverage: float) -> str:
        """Return the block's text with covered runs removed.

        Runs shorter than the n-gram length are kept, as they are only the edge of a repeat in an adjacent block.
        """
        text = self._lines[block].partition(b" ")[2].decode()
        if coverage * self.words.sizes[block] < self._length:
            return text
        is_covered = token_mask[
            self.words.offsets[block] + 1 : self.words.offsets[block + 1]
        ]
        run_ids = np.cumsum(changes(is_covered))
        drop_mask = is_covered & (np.bincount(run_ids)[run_ids] >= self._length)
        return " ".join(
            word for word, drop in zip(text.split(" "), drop_mask) if not drop
        )


def _build_gram_table(grams: np.ndarray, **columns: int | np.ndarray) -> pa.Table:
    return pa.table(
        {
            "gram": grams,
            **{
                name: np.full(len(grams), value, np.int64)
                for name, value in columns.items()
            },
        }
    )
