"""Count tokens with a unigram model, segmenting each distinct pre-token in the corpus only once.

Distinct pre-tokens are sorted so that shared prefixes are adjacent, then inserted into tries. Each node stores the
forward (Viterbi) score of its prefix, which is computed when the node is created and reused by all its descendants.
The token counts at the terminal nodes are then summed per document.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from callyield.llm.arrays import buffers
from callyield.llm.corpus import materialize
from callyield.llm.subwords import read_vocabulary_file
from callyield.llm.vocabulary import WordSums, word_counts
from callyield.llm.words import Words

SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0
# Sorted input never revisits an earlier branch, so resetting the trie only requires recomputing one path.
MAX_TRIE_NODES = 20_000


@dataclass(frozen=True)
class UnigramModel:
    """Subword pieces and their natural log probabilities. Unknown characters fall back to one token per UTF-8 byte."""

    scores: Mapping[str, float]

    @classmethod
    def from_sentencepiece(cls, path: str = "piece_bpe_32k.model") -> "UnigramModel":
        """Load the pieces of a SentencePiece model. The model's text normalisation, if any, is not applied.

        Unigram models provide log probabilities. BPE models provide only ranks, which are converted to probabilities
        using Zipf's law, so the resulting token counts only approximate the true BPE counts.
        """
        model = SentencePieceProcessor(model_proto=read_vocabulary_file(path))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        regular_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = {
            model.id_to_piece(piece_id).replace(SPACE_MARK, " "): model.get_score(
                piece_id
            )
            for piece_id in regular_ids
        }
        if all(score.is_integer() for score in scores.values()):
            harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
            ranked_pieces = sorted(scores, key=scores.get, reverse=True)
            scores = {
                piece: -math.log(rank * harmonic_sum)
                for rank, piece in enumerate(ranked_pieces, 1)
            }
        return cls(scores)

    @cached_property
    def endings(self) -> dict[str, float]:
        """Map pieces to their scores and non-piece suffixes to -inf. A backward search stops at any missing key."""
        return {
            piece[start:]: -math.inf
            for piece in self.scores
            for start in range(1, len(piece))
        } | dict(self.scores)

    @cached_property
    def unknown_score(self) -> float:
        """The score of an out-of-vocabulary character."""
        return min(self.scores.values(), default=0.0) - UNKNOWN_PENALTY


class PrefixTrie:
    """A trie of pre-tokens that stores the score and token count of each prefix's best segmentation."""

    def __init__(self, model: UnigramModel):
        self._model = model
        self._children: dict[tuple[int, str], int] = {}
        self._best: list[tuple[float, int]] = [(0.0, 0)]

    def __len__(self) -> int:
        return len(self._best)

    def insert(self, pre_token: str) -> tuple[float, int]:
        """Insert the pre-token and return the score and token count at its terminal node."""
        node, path = 0, [self._best[0]]
        for character in pre_token:
            node = self._children.setdefault((node, character), len(self._best))
            if node == len(self._best):
                self._best.append(self._forward(pre_token, path))
            path.append(self._best[node])
        return path[-1]

    def _forward(
        self, pre_token: str, path: list[tuple[float, int]]
    ) -> tuple[float, int]:
        """Run one Viterbi step: return the best score and token count from extending an ancestor by a single piece."""
        end = len(path)
        suffix_scores = self._model.endings
        best = (
            path[-1][0] + self._model.unknown_score,
            -path[-1][1] - len(pre_token[end - 1].encode()),
        )
        for start in range(end - 1, -1, -1):
            score = suffix_scores.get(pre_token[start:end])
            if score is None:
                break
            best = max(best, (path[start][0] + score, -path[start][1] - 1))
        return best[0], -best[1]


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Return ``doc_id``, ``n_pre_tokens``, ``n_tokens`` and ``log_probability`` for each document's best segmentation.

    Each text is prefixed with a space. Every space starts a pre-token, and each newline is a separate pre-token. Ties
    favour the segmentation with fewer tokens. Null and empty texts have no tokens. Duplicate rows and null ids are
    preserved, other columns are ignored, and empty input yields empty output.
    """
    segmented_df = materialize(segment_pre_tokens(docs, model))
    extra_columns = {"n_pre_tokens long": lambda words, _: words.sizes}
    totals_df = WordSums(
        docs, pre_tokens, segmented_df, ["n_tokens", "log_probability"], extra_columns
    ).totals()
    return totals_df.select(
        "key.doc_id", "n_pre_tokens", F.col("n_tokens").cast("long"), "log_probability"
    )


def segment_pre_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Return each distinct pre-token as ``word``, with its ``occurrences``, ``log_probability`` and ``n_tokens``."""

    def segment_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        trie = PrefixTrie(model)
        for batch in batches:
            scores = np.zeros(len(batch))
            counts = np.zeros(len(batch), np.int64)
            for index, pre_token in enumerate(batch["word"].to_pylist()):
                if len(trie) > MAX_TRIE_NODES:
                    trie = PrefixTrie(model)
                scores[index], counts[index] = trie.insert(pre_token)
            yield batch.append_column(
                "log_probability", pa.array(scores)
            ).append_column("n_tokens", pa.array(counts))

    partitioned_df = (
        word_counts(docs, pre_tokens)
        .select("word", "occurrences")
        .repartitionByRange("word")
    )
    schema = "word string, occurrences long, log_probability double, n_tokens long"
    return partitioned_df.sortWithinPartitions("word").mapInArrow(
        segment_partition, schema
    )


def pre_tokens(texts: pa.Array) -> Words:
    """Prefix each non-empty text with a space, then split before every space and around every newline."""
    normalized = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
    content, offsets = buffers(
        pc.binary_join_element_wise(
            pc.if_else(pc.equal(normalized, ""), "", " "), normalized, ""
        )
    )
    is_newline = content == ord("\n")
    is_boundary = np.append((content == ord(" ")) | is_newline, True)
    is_boundary[1:] |= is_newline
    boundaries = np.flatnonzero(is_boundary)
    return Words.cut(content, boundaries, np.searchsorted(boundaries, offsets))
