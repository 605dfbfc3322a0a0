"""Redact PII and the quasi-identifiers that could disclose it (based on Sanchez and Batet, 2016).

Protected entities are detected with regular expressions. An entity c has information content IC(c) = -log p(c), of
which a term t discloses the pointwise mutual information PMI(c, t) = log(p(c, t) / (p(c) p(t))). Probabilities are
fractions of all documents, and p(c, t) counts co-occurrence anywhere in a document. A term with PMI of at least
IC(c) / strictness is a quasi-identifier and is redacted from every document, even those without the entity. It is
replaced by its generalised form if that form is below the same threshold, and removed otherwise.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callyield.llm.arrays import changes, chunk_batches, find
from callyield.llm.corpus import (
    KEY_FIELD,
    MAX_BROADCAST_ROWS,
    skew_safe_join,
    row_key,
    materialize,
    select_texts,
)
from callyield.llm.spans import (
    SPAN_SCHEMA,
    SPAN_TYPE,
    Rule,
    Span,
    replace_spans,
    find_rule_spans,
)
from callyield.llm.words import hash_strings, normalize_texts, split_normalized_words
from callyield.operators.joins import broadcast_if_small

GENERALISED, REMOVED = "generalised", "removed"
HASH_FILTER_MASK = (1 << 24) - 1
FINDING_TYPE = pa.struct([*SPAN_TYPE, ("term", pa.int64())])


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


def _has_domain(match: re.Match) -> bool:
    return bool(match[1])


def _is_ipv4_address(match: re.Match) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split("."))


def _is_card_number(match: re.Match) -> bool:
    digits = _extract_digits(match)
    luhn_terms = (
        sum(divmod(int(digit) << i % 2, 10)) for i, digit in enumerate(reversed(digits))
    )
    return 14 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


# The email and IP patterns skip runs of characters that cannot match. Retrying at every position would be quadratic.
RULES = (
    Rule(
        "email",
        r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?",
        r"@[A-Za-z0-9-]+\.",
        _has_domain,
    ),
    Rule(
        "ip",
        r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}",
        r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]",
        _is_ipv4_address,
    ),
    Rule(
        "card",
        r"[0-9](?:[\x20-]?[0-9])+",
        r"[0-9](?:[\x20-]?[0-9]){13}",
        _is_card_number,
    ),
    Rule(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda match: 10 <= len(_extract_digits(match)) <= 15,
    ),
)


@dataclass(frozen=True)
class DisclosureSettings:
    """Settings for detecting and generalising quasi-identifiers.

    A ``strictness`` of 1 flags only terms that never occur without the entity; higher values flag more. The term and
    entity must co-occur in at least ``min_texts`` distinct texts, because one text and its exact duplicates are no
    evidence of association. ``broader`` maps lowercase terms to more general ones. Any other term is masked to its
    first ``prefix`` characters and an asterisk, as is common for postcodes and names.
    """

    strictness: float = 1.1
    min_texts: int = 2
    prefix: int = 2
    broader: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if min(self.strictness, self.min_texts) < 1:
            raise ValueError("strictness and min_texts must be 1 or more")

    def general_forms(self, terms: pa.Array) -> pa.Array:
        """Return the generalised form of each lowercase term."""
        masked_terms = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(terms, 0, self.prefix), "*", ""
        )
        keys, replacements = (
            pa.array(list(strings), pa.string())
            for strings in (self.broader, self.broader.values())
        )
        return pc.coalesce(replacements.take(pc.index_in(terms, keys)), masked_terms)


def sanitise(
    docs: DataFrame, settings: DisclosureSettings = DisclosureSettings()
) -> DataFrame:
    """Redact each document and return ``doc_id``, ``spans`` (sorted by start) and the ``sanitised`` text.

    Spans matched by ``RULES`` may overlap and are replaced with a placeholder such as ``[EMAIL]``. Quasi-identifiers
    add spans of kind ``generalised`` or ``removed``; the disclosure threshold is inclusive. A null or empty text has
    no spans and becomes an empty string. Duplicate rows and rows with null ids are preserved, and each counts as a
    document. Other columns are ignored, and empty input returns an empty result.
    """
    texts = select_texts(docs).withColumn("key", row_key())
    quasi_identifiers = materialize(
        find_disclosures(docs, settings)
        .groupBy("term")
        .agg(F.bool_or("general_too").alias("general_too"))
    )
    findings = materialize(
        _find_candidate_spans(texts, quasi_identifiers)
        .distinct()
        .select("key", F.inline("findings"))
    )
    term_matches = skew_safe_join(
        findings.where(F.isnull("kind")), quasi_identifiers, "term", "key"
    )
    term_spans = term_matches.withColumn(
        "kind", F.when(F.col("general_too"), REMOVED).otherwise(GENERALISED)
    )
    spans = materialize(
        findings.where(F.isnotnull("kind"))
        .unionByName(term_spans.drop("general_too"))
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end", "kind"))).alias(
                "spans"
            )
        )
    )
    annotated = texts.join(
        F.broadcast(spans) if findings.count() <= MAX_BROADCAST_ROWS else spans,
        "key",
        "left",
    )
    redacted = _redact_spans(
        F.when(F.isnotnull("spans"), F.col("text")), F.col("spans"), settings
    )
    spans_or_empty = F.coalesce("spans", F.array().cast(f"array<{SPAN_SCHEMA}>"))
    return annotated.select(
        "doc_id",
        spans_or_empty.alias("spans"),
        F.coalesce(redacted, "text").alias("sanitised"),
    )


def find_disclosures(
    docs: DataFrame, settings: DisclosureSettings = DisclosureSettings()
) -> DataFrame:
    """Return the (``entity``, ``term``) pairs that meet the disclosure threshold.

    ``revealed`` is the fraction of the entity's information content that the term discloses. ``general_too`` is true if
    the term's generalised form also meets the threshold. Terms and entities are identified only by their ``xxhash64``.
    """
    texts = select_texts(docs)
    n_docs = texts.count()
    doc_freqs = materialize(_document_frequencies(texts, settings))
    hashed_texts = texts.select(F.xxhash64("text").alias("digest"), "text")
    text_entities = materialize(
        _extract_entities(hashed_texts)
        .groupBy("digest", "entity")
        .agg(F.count("*").alias("copies"))
    )
    n_texts = F.count("*").alias("texts")
    has_min_support = F.col("texts") >= settings.min_texts
    entity_counts = text_entities.groupBy("entity").agg(
        F.sum("copies").alias("mentions"), n_texts
    )
    mentions = materialize(entity_counts.where(has_min_support).drop("texts"))

    # A pair cannot occur in more texts than its entity, so only texts with recurring entities need to be tokenized.
    recurring = materialize(
        skew_safe_join(text_entities, mentions, "entity", "digest").drop("mentions")
    )
    candidate_digests = broadcast_if_small(
        materialize(recurring.select("digest").distinct()), MAX_BROADCAST_ROWS
    )
    terms = _extract_terms(
        hashed_texts.join(candidate_digests, "digest", "left_semi").distinct(), settings
    )
    pairs = terms.join(
        broadcast_if_small(recurring, MAX_BROADCAST_ROWS), "digest"
    ).groupBy("entity", "term")
    cooccurrences = pairs.agg(
        F.sum("copies").alias("together"), n_texts, F.max("general").alias("general")
    )
    frequent_pairs = materialize(cooccurrences.where(has_min_support).drop("texts"))
    candidate_freqs = materialize(
        doc_freqs.join(frequent_pairs.select("term").distinct(), "term", "left_semi")
    )
    pair_stats = skew_safe_join(
        materialize(skew_safe_join(frequent_pairs, candidate_freqs, "term", "entity")),
        mentions,
        "entity",
        "term",
    )

    information_content = F.log(n_docs / F.col("mentions"))
    pmi = information_content + F.log(F.col("together") / F.col("documents"))
    scored = pair_stats.select(
        "entity",
        "term",
        "general",
        F.try_divide(pmi, information_content).alias("revealed"),
    )
    disclosures = materialize(
        scored.where(F.col("revealed") >= 1 / settings.strictness)
    )
    unsafe_forms = disclosures.select(
        "entity", F.col("term").alias("general"), F.lit(True).alias("general_too")
    )
    word_disclosures = disclosures.where(F.isnotnull("general")).join(
        unsafe_forms, ["entity", "general"], "left"
    )
    return word_disclosures.select(
        "entity", "term", "revealed", F.isnotnull("general_too").alias("general_too")
    )


def _document_frequencies(texts: DataFrame, settings: DisclosureSettings) -> DataFrame:
    """Count the ``documents`` containing each ``term``. A word also counts as an occurrence of its generalised form."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            hashes, keys = _document_term_keys(chunk["text"], settings)
            keys = np.sort(keys.ravel())
            yield pa.record_batch(
                {
                    "term": hashes,
                    "documents": np.bincount(keys[changes(keys)] & 0xFFFFFFFF),
                }
            )

    partial_counts = texts.select("text").mapInArrow(
        count_documents, "term long, documents long"
    )
    return partial_counts.groupBy("term").agg(F.sum("documents").alias("documents"))


def _extract_entities(texts: DataFrame) -> DataFrame:
    """Return one row per distinct ``entity`` in each document, with the ``digest`` of the document's text."""

    def normalize_entity(text: str, start: int, end: int, kind: str) -> str:
        value = (
            re.sub("[^0-9]", "", text[start:end])
            if kind in ("card", "phone")
            else text[start:end].lower()
        )
        return f"{kind}:{value}"

    def list_entities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            row_entities = set()
            for row, spans in enumerate(find_rule_spans(chunk["text"], RULES)):
                if spans:
                    text = chunk["text"][row].as_py()
                    row_entities.update(
                        (row, normalize_entity(text, *span)) for span in spans
                    )
            if row_entities:
                rows, entities = map(pa.array, zip(*row_entities))
                yield pa.record_batch(
                    {
                        "digest": chunk["digest"].take(rows),
                        "entity": hash_strings(entities),
                    }
                )

    return texts.mapInArrow(list_entities, "digest long, entity long")


def _extract_terms(texts: DataFrame, settings: DisclosureSettings) -> DataFrame:
    """Return one row per (``digest``, ``term``) pair.

    ``general`` is null for a generalised form that does not itself appear as a word in the text.
    """

    def list_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            hashes, (word_keys, general_keys) = _document_term_keys(
                chunk["text"], settings
            )
            keys = np.concatenate([word_keys, np.setdiff1d(general_keys, word_keys)])
            digests = chunk["digest"].take(keys >> 32)
            terms = hashes[keys & 0xFFFFFFFF]
            general = [
                pa.array(hashes[general_keys & 0xFFFFFFFF]),
                pa.nulls(len(keys) - len(word_keys), pa.int64()),
            ]
            yield pa.record_batch(
                {"digest": digests, "term": terms, "general": pa.concat_arrays(general)}
            )

    return texts.mapInArrow(list_terms, "digest long, term long, general long")


def _document_term_keys(
    texts: pa.Array, settings: DisclosureSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all terms and a two-row array of packed (document, term) keys.

    The first row holds each document's distinct words and the second their generalised forms. A key stores the
    document index in its high 32 bits and the term index in its low 32 bits.
    """
    words = split_normalized_words(texts)
    terms = pa.concat_arrays(
        [words.distinct, settings.general_forms(words.distinct)]
    ).dictionary_encode()
    doc_idx, codes, _ = words.bags()
    return (
        hash_strings(terms.dictionary),
        doc_idx << 32 | terms.indices.to_numpy().reshape(2, -1)[:, codes],
    )


def _find_candidate_spans(texts: DataFrame, quasi_identifiers: DataFrame) -> DataFrame:
    """Return rule spans and candidate quasi-identifier spans (null ``kind``), omitting documents with neither.

    Only the low 24 bits of each quasi-identifier's hash are broadcast. This bounds the broadcast size, but candidates
    may include false positives.
    """
    masked_hashes = (
        quasi_identifiers.select(F.col("term").bitwiseAND(HASH_FILTER_MASK))
        .distinct()
        .toArrow()[0]
        .to_numpy()
    )
    hash_filter = texts.sparkSession.sparkContext.broadcast(np.sort(masked_hashes))

    def find_candidate_terms(
        texts: pa.Array, spans: list[list[Span]]
    ) -> Iterator[tuple[int, list[tuple]]]:
        words = split_normalized_words(texts)
        is_candidate = find(hash_filter.value, words.hashes & HASH_FILTER_MASK) >= 0
        term_hashes = dict(
            zip(
                words.distinct.filter(is_candidate).to_pylist(),
                words.hashes[is_candidate].tolist(),
            )
        )
        positions = np.flatnonzero(is_candidate[words.codes])
        candidates = pa.ListArray.from_arrays(
            positions.searchsorted(words.offsets),
            words.distinct.take(words.codes[positions]),
        )
        rows = pc.indices_nonzero(candidates.value_lengths())
        for row, text in zip(rows.to_pylist(), normalize_texts(texts.take(rows))):
            word_spans = _find_words_outside_spans(
                text.as_py(), candidates[row].as_py(), spans[row]
            )
            yield row, [
                (start, end, None, term_hashes[word]) for start, end, word in word_spans
            ]

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            spans = find_rule_spans(chunk["text"], RULES)
            findings = [[(*span, None) for span in doc_spans] for doc_spans in spans]
            for row, term_spans in find_candidate_terms(chunk["text"], spans):
                findings[row] += term_spans
            batch = pa.record_batch(
                {
                    "key": chunk["key"],
                    "findings": pa.array(findings, pa.list_(FINDING_TYPE)),
                }
            )
            yield batch.filter(list(map(bool, findings)))

    findings_field = (
        "findings array<struct<start: int, end: int, kind: string, term: long>>"
    )
    return texts.select("key", "text").mapInArrow(
        scan_batches, f"{KEY_FIELD}, {findings_field}"
    )


def _find_words_outside_spans(
    text: str, words: list[str], spans: list[Span]
) -> Iterator[tuple[int, int, str]]:
    """Yield ``(start, end, word)`` for each occurrence of ``words`` that does not overlap a span.

    ``text`` must be normalized, and ``words`` must list every occurrence in text order.
    """
    covered = bytearray(len(text))
    for start, end, _ in spans:
        covered[start:end] = b"\x01" * (end - start)
    padded, end = f" {text} ", 0
    for word in words:
        start = padded.index(f" {word} ", end)
        end = start + len(word)
        if covered.find(1, start, end) < 0:
            yield start, end, word


def _redact_spans(text: Column, spans: Column, settings: DisclosureSettings) -> Column:
    def get_replacement(
        forms: Iterator[str], start: int, end: int, kind: str
    ) -> tuple[int, int, str]:
        if kind == GENERALISED:
            return start, end, next(forms)
        return start, end, "" if kind == REMOVED else f"[{kind.upper()}]"

    @F.arrow_udf("string")
    def sanitise_text(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = list(zip(texts.to_pylist(), span_lists.to_pylist()))
        to_generalise = (
            (content, span)
            for content, doc_spans in rows
            for span in doc_spans or ()
            if span["kind"] == GENERALISED
        )
        terms = pa.array(
            [content[span["start"] : span["end"]] for content, span in to_generalise],
            pa.string(),
        )
        forms = iter(settings.general_forms(pc.utf8_lower(terms)).to_pylist())
        redacted = [
            doc_spans
            and replace_spans(
                content, [get_replacement(forms, **span) for span in doc_spans]
            )
            for content, doc_spans in rows
        ]
        return pa.array(redacted, pa.string())

    return sanitise_text(text, spans)
