"""Vectorized tokenization of text batches, without creating a Python object per token."""

from dataclasses import dataclass
from functools import cached_property
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from callyield.llm.arrays import buffers, sizes_to_offsets, pack_arrays, find_runs

SPARK_HASH_SEED = 42
FIRST_COMBINING_BYTE = 0xCC

# Lookup tables of word bytes: everything but ASCII whitespace, and ASCII alphanumerics plus all non-ASCII bytes.
NON_WHITESPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
LETTER_OR_DIGIT = np.array(
    [byte > 127 or bytes([byte]).isalnum() for byte in range(256)]
)
# Non-ASCII punctuation: Latin-1 symbols, general punctuation, and East Asian full-width punctuation.
WIDE_PUNCTUATION = "\u00a0-\u00bf\u2000-\u206f\u3000-\u3003\uff01-\uff0f\uff1a-\uff1f"
NON_SPACE_SEPARATOR = (
    rf"[\x00-\x1F\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F{WIDE_PUNCTUATION}]"
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a text batch. Text i consists of ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def cut(
        cls, content: np.ndarray, word_offsets: np.ndarray, text_offsets: np.ndarray
    ) -> "Words":
        """Split UTF-8 bytes at ``word_offsets`` and dictionary-encode the resulting words."""
        encoded = (
            pack_arrays(content, word_offsets).view(pa.string()).dictionary_encode()
        )
        return cls(encoded.dictionary, encoded.indices.to_numpy(), text_offsets)

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each distinct word, matching Spark's ``xxhash64``."""
        return hash_strings(self.distinct)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, given per distinct word, over the tokens of each text."""
        totals = np.zeros(len(self.sizes))
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(
            values.astype(np.float64).take(self.codes), self.offsets[:-1][non_empty]
        )
        return totals

    def bags(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return bag-of-words counts as (text index, word code, count) arrays, ordered by text."""
        packed_keys = np.sort(self.owners << 32 | self.codes)
        starts, counts = find_runs(packed_keys)
        return packed_keys[starts] >> 32, packed_keys[starts] & 0xFFFFFFFF, counts


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string to the same value as Spark's ``xxhash64``."""
    raw = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, raw, repeat(SPARK_HASH_SEED)), np.uint64, len(raw)
    ).view(np.int64)


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace."""
    return _split_byte_runs(texts, NON_WHITESPACE)


def split_lowercase_with_punctuation(texts: pa.Array) -> Words:
    """Like ``split_on_whitespace``, but lowercase A-Z and also split between an ASCII letter and a comma or period.

    A letter that may be followed by a combining mark keeps its case, because case can affect Unicode composition.
    """
    original, text_offsets = buffers(texts)
    content = buffers(pc.ascii_lower(texts))[0].copy()
    may_combine = np.append(original >= FIRST_COMBINING_BYTE, False)
    may_combine[text_offsets] = False
    np.copyto(content, original, where=may_combine[1:])
    split_points = (
        np.flatnonzero((content[1:] == ord(",")) | (content[1:] == ord("."))) + 1
    )
    split_points = split_points[
        (content[split_points - 1] >= ord("a"))
        & (content[split_points - 1] <= ord("z"))
    ]
    return _split_byte_runs(
        pack_arrays(content, text_offsets), NON_WHITESPACE, split_points
    )


def split_normalized_words(texts: pa.Array) -> Words:
    """Split texts into lowercase words, dropping punctuation."""
    cleaned = pc.replace_substring_regex(texts, f"[{WIDE_PUNCTUATION}]", " ")
    return _split_byte_runs(pc.utf8_lower(cleaned), LETTER_OR_DIGIT)


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace each ``split_normalized_words`` separator with a space, preserving word positions."""
    return pc.utf8_lower(pc.replace_substring_regex(texts, NON_SPACE_SEPARATOR, " "))


def _split_byte_runs(
    texts: pa.Array, is_word_byte: np.ndarray, extra_splits: np.ndarray | int = 0
) -> Words:
    content, text_offsets = buffers(texts)
    in_word = np.frombuffer(content.tobytes().translate(is_word_byte.tobytes()), bool)
    continues_word = np.zeros(len(content) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = continues_word[extra_splits] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words.cut(
        content[in_word],
        sizes_to_offsets(ends - starts),
        np.searchsorted(starts, text_offsets),
    )
