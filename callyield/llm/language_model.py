"""Train the attention network on a full corpus, and score documents with it and with a unigram baseline.

Common words are tokenized once. Training uses local SGD: in each phase, every task starts from the same parameters and
trains on its own partition, and Spark averages the parameter deltas. Each training document is in exactly one phase.
The early phases are short so that tasks converge on consistent classes before most of the data is consumed.
Only the fixed-size parameters are collected from the executors.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callyield.llm.arrays import buffers, chunk_batches, pack_arrays, text_chunk_slices
from callyield.llm.attention import (
    Architecture,
    Network,
    Parameters,
    init_parameters,
    decay_emission_counts,
)
from callyield.llm.corpus import KEY_FIELD, row_key, materialize, select_texts
from callyield.llm.subwords import TiktokenVocabulary
from callyield.llm.vocabulary import WordSums, word_counts
from callyield.llm.words import Words, split_on_whitespace

# Training phase for each of the 32 hash buckets of training documents.
PHASE_BY_BUCKET = [0] * 1 + [1] * 3 + [2] * 28
HOLDOUT_PHASE = -1


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its tokenizer vocabulary."""

    vocabulary: TiktokenVocabulary
    shape: Architecture
    parameters: Parameters

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, ``n_subwords`` and ``score`` (log10 probability, including EOS)."""
        vocabulary = self.vocabulary

        def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in chunk_batches(batches):
                words = _split_lowercase_words(chunk["text"])
                ids = _text_ids(
                    words, pa.nulls(len(words.distinct), pa.binary()), vocabulary
                )
                yield pa.record_batch({"key": chunk["key"], "ids": ids})

        tokenized = (
            select_texts(docs)
            .withColumn("key", row_key())
            .mapInArrow(tokenize, f"{KEY_FIELD}, ids binary")
        )
        return self.score_ids(tokenized).select("key.doc_id", "n_subwords", "score")

    def score_ids(self, tokenized: DataFrame) -> DataFrame:
        """Return ``key``, ``n_subwords`` and ``score`` for each input row of ``key`` and packed token ``ids``."""
        broadcast_params = tokenized.sparkSession.sparkContext.broadcast(
            self.parameters
        )
        architecture = self.shape
        id_type = _id_type(self.vocabulary)

        def score_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            network = Network(broadcast_params.value, architecture)
            for chunk, ids, offsets in _id_chunks(batches, id_type):
                scores = network.score(ids, offsets)
                yield pa.record_batch(
                    {
                        "key": chunk["key"],
                        "n_subwords": np.diff(offsets) + 1,
                        "score": scores,
                    }
                )

        return tokenized.select("key", "ids").mapInArrow(
            score_texts, f"{KEY_FIELD}, n_subwords long, score double"
        )


def score_documents(
    docs: DataFrame,
    is_training: Column,
    rank_file: str = "byte_bpe_multi_50k.tiktoken",
    architecture: Architecture = Architecture(),
) -> DataFrame:
    """Train the network and a unigram baseline, then score every document with both.

    Returns ``doc_id``, the network's ``n_subwords`` and log10 probability ``score``, and the baseline's ``n_tokens``,
    ``n_known``, ``train_tokens`` and ``base_score``.

    The baseline's tokens are the words plus one end-of-sequence (EOS) token. It uses add-one smoothing with one extra
    type for out-of-vocabulary words.

    Both models train on all documents that satisfy ``is_training``, a predicate on ``doc_id`` and ``text``. Both ignore
    ASCII case and treat all whitespace alike. A null or empty text contains only EOS. With no training documents, the
    network keeps its random initialization. Duplicate rows and null ids are each counted and each produce an output
    row. Other columns are ignored, and empty input produces empty output.
    """
    vocabulary = TiktokenVocabulary(rank_file)
    counts = materialize(word_counts(docs, _split_lowercase_words, is_training))
    n_train_docs = select_texts(docs).where(is_training).count()
    n_train_words, n_word_types = counts.agg(
        F.sum("chosen"), F.count_if(F.col("chosen") > 0)
    ).first()

    @F.arrow_udf("binary")
    def encode_words(words: pa.Array) -> pa.Array:
        return _word_ids(words, vocabulary)

    word_features = {
        "known": F.signum("chosen"),
        "log_count": F.log10(F.col("chosen") + 1),
    }
    word_lookup = counts.withColumns(
        {**word_features, "ids": encode_words("word")}
    ).drop("chosen")
    doc_features = {
        "n_tokens long": lambda words, _: words.sizes + 1,
        "ids binary": lambda words, common_words: _text_ids(
            words, common_words["ids"], vocabulary
        ),
    }
    bucket = F.pmod(F.xxhash64(row_key()), len(PHASE_BY_BUCKET)).cast("int")
    phase = F.when(is_training, F.lit(PHASE_BY_BUCKET)[bucket]).otherwise(HOLDOUT_PHASE)
    sums = WordSums(
        docs,
        _split_lowercase_words,
        word_lookup,
        list(word_features),
        doc_features,
        phase,
    )

    model = train(
        sums.measured.withColumnRenamed("part", "phase"), vocabulary, architecture
    )
    scores = materialize(model.score_ids(sums.measured).dropDuplicates(["key"]))
    n_train_tokens = (n_train_words or 0) + n_train_docs
    log_total = F.log10(F.lit(n_train_tokens + n_word_types + min(n_train_docs, 1) + 1))
    return (
        sums.totals()
        .join(scores, "key")
        .select(
            "key.doc_id",
            "n_subwords",
            "score",
            "n_tokens",
            (F.col("known") + min(n_train_docs, 1)).cast("long").alias("n_known"),
            F.lit(n_train_tokens).cast("long").alias("train_tokens"),
            (
                F.col("log_count")
                + F.log10(F.lit(n_train_docs + 1))
                - F.col("n_tokens") * log_total
            ).alias("base_score"),
        )
    )


def train(
    tokenized: DataFrame,
    vocabulary: TiktokenVocabulary,
    architecture: Architecture,
    seed: int = 0,
) -> LanguageModel:
    """Train a model for one epoch on materialized rows of packed token ``ids`` and their ``phase``."""
    parameters = init_parameters(architecture, vocabulary.size, seed)
    for phase in sorted(set(PHASE_BY_BUCKET)):
        phase_docs = tokenized.where(F.col("phase") == phase).select("ids")
        if not phase_docs.isEmpty():
            parameters = _train_phase(
                phase_docs,
                decay_emission_counts(parameters),
                architecture,
                _id_type(vocabulary),
            )
    return LanguageModel(vocabulary, architecture, parameters)


def _train_phase(
    phase_docs: DataFrame,
    parameters: Parameters,
    architecture: Architecture,
    id_type: np.dtype,
) -> Parameters:
    """Run one phase of local SGD and return the updated parameters.

    Emission count deltas are summed. Every other matrix row is updated by its token-weighted mean delta across the
    tasks that changed it.
    """
    broadcast_params = phase_docs.sparkSession.sparkContext.broadcast(parameters)
    max_width = max(matrix.shape[1] for matrix in parameters.values())

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network(broadcast_params.value, architecture)
        n_tokens = 0
        for chunk, ids, offsets in _id_chunks(batches, id_type):
            network.learn(ids, offsets)
            n_tokens += len(ids) + len(chunk)
        for name, matrix in network.parameters.items():
            delta = matrix - broadcast_params.value[name]
            changed_rows = np.flatnonzero(delta.any(axis=1))
            padded_deltas = np.pad(
                delta[changed_rows], ((0, 0), (0, max_width - matrix.shape[1]))
            ).ravel()
            yield pa.record_batch(
                {
                    "matrix": pa.repeat(name, len(changed_rows)),
                    "row": changed_rows,
                    "tokens": np.full(len(changed_rows), n_tokens),
                    "change": pa.ListArray.from_arrays(
                        np.arange(len(changed_rows) + 1) * max_width, padded_deltas
                    ),
                }
            )

    is_count = F.col("matrix") == "emissions"
    weight = F.when(is_count, 1).otherwise(F.col("tokens"))
    total_weight = F.when(is_count, 1).otherwise(F.sum("tokens"))
    merged_deltas = (
        phase_docs.mapInArrow(
            train_partition, "matrix string, row long, tokens long, change array<float>"
        )
        .groupBy("matrix", "row")
        .agg(
            F.array(
                *(
                    F.sum(F.col("change")[index] * weight) / total_weight
                    for index in range(max_width)
                )
            ).alias("change")
        )
        .toArrow()
    )
    broadcast_params.destroy()
    updated = {name: matrix.copy() for name, matrix in parameters.items()}
    for name, matrix in updated.items():
        matrix_deltas = merged_deltas.filter(pc.field("matrix") == name)
        padded_deltas = (
            pc.list_flatten(matrix_deltas["change"]).to_numpy().reshape(-1, max_width)
        )
        matrix[matrix_deltas["row"].to_numpy()] += padded_deltas[:, : matrix.shape[1]]
    return updated


def _id_chunks(batches: Iterator[pa.RecordBatch], id_type: np.dtype) -> Iterator[tuple]:
    """Yield chunks of rows, each with its flattened token ids and per-document offsets."""
    for batch in batches:
        for chunk_slice in text_chunk_slices(batch["ids"]):
            data, offsets = buffers(batch["ids"][chunk_slice])
            yield batch[chunk_slice], data.view(id_type), offsets // id_type.itemsize


def _word_ids(words: pa.Array, vocabulary: TiktokenVocabulary) -> pa.Array:
    ids, offsets = vocabulary.encode_words(
        words.to_numpy(zero_copy_only=False).tolist()
    )
    return pack_arrays(ids.astype(_id_type(vocabulary)), offsets)


def _text_ids(
    words: Words, cached_ids: pa.Array, vocabulary: TiktokenVocabulary
) -> pa.Array:
    """Return each text's packed token ids, tokenizing only the distinct words whose ``cached_ids`` are null."""
    is_missing = cached_ids.is_null()
    word_ids = pc.replace_with_mask(
        cached_ids, is_missing, _word_ids(words.distinct.filter(is_missing), vocabulary)
    )
    data, offsets = buffers(word_ids.take(words.codes))
    return pack_arrays(data, offsets[words.offsets])


def _id_type(vocabulary: TiktokenVocabulary) -> np.dtype:
    return np.min_scalar_type(vocabulary.size)


def _split_lowercase_words(texts: pa.Array) -> Words:
    return split_on_whitespace(pc.ascii_lower(texts))
