"""Public tokenizer vocabularies. Files are read on the driver and serialized with the tasks."""

import base64
import os
from collections.abc import Callable
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from callyield.llm.arrays import buffers, sizes_to_offsets, pack_arrays
from callyield.llm.words import Words, split_lowercase_with_punctuation

# The concatenated token ids of a batch of strings, and each string's offset into them.
Encoded = tuple[np.ndarray, np.ndarray]

ID_TYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 500_000
WORDS_PER_CALL = 512
END_OF_CYRILLIC = 0x530

# The published pre-tokenizer regex for the byte-level rank files.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_vocabulary_file(path: str) -> bytes:
    """Read a vocabulary file. Bare file names are resolved against ``TOKENIZER_DIR`` if it is set."""
    base_dir = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
    return Path(base_dir, path).read_bytes()


class TiktokenVocabulary:
    """A ``tiktoken`` vocabulary."""

    def __init__(self, path: str):
        self._content = read_vocabulary_file(path)
        self.size = len(self._content.splitlines())

    def __getstate__(self) -> dict:
        return {"_content": self._content, "size": self.size}

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self._content.splitlines())
        }
        separator = {"\n": self.size}
        return tiktoken.Encoding(
            "ranks",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=separator,
        )

    def encode(self, text: str) -> list[int]:
        """Encode a text as token ids."""
        return self._encoding.encode_ordinary(text)

    def encode_words(self, words: list[str]) -> Encoded:
        """Encode words, each with a leading space, in a single tokenizer call. Words must not contain newlines."""
        lines = " " + "\n ".join(words) + "\n" if words else ""
        ids = np.array(self._encoding.encode(lines, allowed_special="all"), ID_TYPE)
        separator_indices = np.flatnonzero(ids == self.size)
        return np.delete(ids, separator_indices), np.append(
            0, separator_indices - np.arange(len(separator_indices))
        )


class HuggingFaceVocabulary:
    """A ``tokenizers`` vocabulary. Special token strings in the input are encoded as ordinary text."""

    def __init__(self, path: str):
        self._content = read_vocabulary_file(path)

    def __getstate__(self) -> dict:
        return {"_content": self._content}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._content)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode_texts(self, texts: list[str]) -> Encoded:
        """Encode arbitrary texts as token ids."""
        return _encode_in_batches(self._text_ids, texts)

    def encode_words(self, words: list[str]) -> Encoded:
        """Encode lowercase words. Words made only of plain letters skip normalisation and go directly to the model."""
        return _encode_in_batches(self._word_ids, words)

    def _text_ids(self, texts: list[str]) -> list[list[int]]:
        return [
            encoded.ids
            for encoded in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def _word_ids(self, words: list[str]) -> list[list[int]]:
        char_map = self._plain_letters
        tokenize = self._tokenizer.model.tokenize
        plain_mask = list(map(frozenset(map(chr, char_map)).issuperset, words))
        fallback_ids = iter(
            self._text_ids(
                [word for word, is_plain in zip(words, plain_mask) if not is_plain]
            )
        )
        translated = (
            word if word.isascii() else word.translate(char_map) for word in words
        )
        return [
            [token.id for token in tokenize(word)] if is_plain else next(fallback_ids)
            for word, is_plain in zip(translated, plain_mask)
        ]

    @cached_property
    def _plain_letters(self) -> dict[int, str]:
        """Map Latin, Greek and Cyrillic letters that are neither normalised nor split to their pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        return {
            ord(letter): pre_tokenizer.pre_tokenize_str(letter)[0][0]
            for letter in filter(
                str.islower,
                map(chr, range(END_OF_CYRILLIC if normalizer and pre_tokenizer else 0)),
            )
            if letter.isalpha()
            and normalizer.normalize_str(letter) == letter
            and len(pre_tokenizer.pre_tokenize_str(f"a{letter}a")) == 1
        }

    def works_by_word(self) -> bool:
        """Check that case and whitespace are ignored, so ``split_lowercase_with_punctuation`` preserves token ids."""
        probe = (
            " It's 42,\tOr\n\nso,  (they\x0bsay). Unquestionably. Grüße, мир\x0c\r\n"
        )
        ids, _ = WordEncoder(self)(split_lowercase_with_punctuation(pa.array([probe])))
        return [ids.tolist()] == self._text_ids([probe])


class WordEncoder:
    """Encode words as token ids using a per-task cache, calling the tokenizer only for cache misses."""

    def __init__(self, vocabulary: HuggingFaceVocabulary):
        self._vocabulary = vocabulary
        self._known: dict[str, bytes] = {}

    def __call__(self, words: Words) -> Encoded:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if len(self._known) > MAX_CACHED_WORDS:
            self._known.clear()
        cache = self._known
        distinct_words = words.distinct.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(cache.get, distinct_words))
        miss_indices = [index for index, ids in enumerate(encoded) if ids is None]
        new_ids = pack_arrays(
            *self._vocabulary.encode_words(
                [distinct_words[index] for index in miss_indices]
            )
        )
        for index, ids in zip(miss_indices, new_ids.to_numpy(zero_copy_only=False)):
            encoded[index] = cache[distinct_words[index]] = ids
        id_buffer, byte_offsets = buffers(
            pa.array(encoded, pa.large_binary()).take(words.codes)
        )
        return id_buffer.view(ID_TYPE), byte_offsets[words.offsets] // ID_TYPE.itemsize


def _encode_in_batches(
    encode: Callable[[list[str]], list[list[int]]], strings: list[str]
) -> Encoded:
    batches = (
        strings[start : start + WORDS_PER_CALL]
        for start in range(0, len(strings), WORDS_PER_CALL)
    )
    ids, sizes = [], []
    for encoded in map(encode, batches):
        ids.extend(chain.from_iterable(encoded))
        sizes.extend(map(len, encoded))
    return np.array(ids, ID_TYPE), sizes_to_offsets(sizes)
