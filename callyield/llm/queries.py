"""Jobs that take ``(spark, data_dir)`` and run a corpus operator over a full table with its default settings."""

from collections.abc import Sequence
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callyield.llm import sanitisation, secret_scan, syncmers
from callyield.llm.corpus import read_corpus_table
from callyield.llm.decontamination import find_contamination
from callyield.llm.language_model import score_documents
from callyield.llm.main_text import extract_main_text
from callyield.llm.near_duplicates import cluster_near_duplicates
from callyield.llm.neighbours import partition_into_blocks, lead_in_block
from callyield.llm.packing import pack_documents
from callyield.llm.spans import Rule, count_spans, format_spans
from callyield.llm.token_counts import UnigramModel, count_tokens
from callyield.llm.toxicity import fit_toxicity


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII and quasi-identifiers in each document, along with the redacted text."""
    sanitised = sanitisation.sanitise(read_corpus_table(spark, data_dir, "documents"))
    report_columns = _span_report_columns(
        sanitisation.RULES, sanitisation.GENERALISED, sanitisation.REMOVED
    )
    return sanitised.select("doc_id", *report_columns, "sanitised")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap the benchmark, and the benchmark items they match."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    n_hit = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return contamination.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected severity and toxicity flag with a model trained on ``labels.toxic``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels"), "toxic"
    ).grade(docs)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document."""
    return count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        UnigramModel.from_sentencepiece(),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, and flag the document to keep in each cluster."""
    clusters = cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return clusters.withColumn("keep", F.col("doc_id").eqNullSafe(F.col("class_id")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a unigram model and an attention model.

    One seventh of the documents are held out of training.
    """
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    scores = score_documents(read_corpus_table(spark, data_dir, "documents"), ~held_out)
    count_columns = ("n_tokens", "n_known", "train_tokens")
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        *count_columns,
        "base_score",
        "score",
        "n_subwords",
    )


def fingerprint_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document and compute its Jaccard similarity to an edited version and to the next document.

    The edit replaces the second half of the text with an equal-length prefix of the next document by id, wrapping from
    the last document to the first. ``anchors_in_place`` counts the k-mers matched at the same position after the edit.
    """
    docs = partition_into_blocks(
        read_corpus_table(spark, data_dir, "documents")
    ).withColumn("n_chars", F.length("text"))
    half_length = F.shiftright("n_chars", 1)
    docs = docs.withColumn(
        "edited",
        F.concat(
            F.left("text", F.col("n_chars") - half_length),
            F.left(lead_in_block("text"), half_length),
        ),
    )
    for column in ("text", "edited"):
        docs = syncmers.with_anchors(docs, column, f"{column}_anchors")
    matches = syncmers.match_anchors(F.col("text_anchors"), F.col("edited_anchors"))
    docs = docs.withColumns(
        {
            "edited_sha256": F.sha2("edited", 256),
            "hashes": syncmers.hash_set(F.col("text_anchors")),
            "edited_hashes": syncmers.hash_set(F.col("edited_anchors")),
            "n_anchors": F.size("text_anchors"),
            "anchors_in_place": F.size(
                F.filter(matches, lambda match: match.position == match.other_position)
            ),
        }
    )
    original_hashes = F.col("hashes")
    edited_hashes = F.col("edited_hashes")
    with_next = docs.withColumn("next_hashes", lead_in_block("hashes")).where(
        ~F.col("guest")
    )
    return with_next.select(
        "doc_id",
        F.col("n_chars").cast("long"),
        "edited_sha256",
        syncmers.hashes_to_hex(original_hashes).alias("fingerprint"),
        syncmers.hashes_to_hex(edited_hashes).alias("edited_fingerprint"),
        syncmers.jaccard_similarity(original_hashes, edited_hashes).alias(
            "near_edited"
        ),
        syncmers.jaccard_similarity(original_hashes, F.col("next_hashes")).alias(
            "near_next"
        ),
        "n_anchors",
        "anchors_in_place",
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials and random-looking strings in each document."""
    findings = secret_scan.find_secrets(read_corpus_table(spark, data_dir, "documents"))
    return findings.select(
        "doc_id", *_span_report_columns(secret_scan.RULES, secret_scan.RANDOM_KIND)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    return with_checksum(
        pack_documents(read_corpus_table(spark, data_dir, "documents"))
    ).drop("ids")


def with_checksum(pieces: DataFrame) -> DataFrame:
    """Add the CRC-32 checksum of each packed piece's token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def load_sql(name: str) -> str:
    """Load a reference query, written in DuckDB SQL, from the ``sql`` directory."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def _span_report_columns(rules: Sequence[Rule], *extra_kinds: str) -> list[Column]:
    """Build the report columns: span counts per rule, a hash of those spans, all spans as text, and counts per
    extra kind.
    """
    kinds = [rule.kind for rule in rules]
    spans = F.col("spans")
    return [
        *(count_spans(spans, kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(spans, kinds), 256).alias("base_sha256"),
        format_spans(spans, [*kinds, *extra_kinds]).alias("spans"),
        *(count_spans(spans, kind).alias(f"n_{kind}") for kind in extra_kinds),
    ]
