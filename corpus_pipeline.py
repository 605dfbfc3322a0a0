"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All stages except the last
preserve the input schema, including extra columns. Null and empty texts are never flagged as toxic or contaminated,
are treated as duplicates of each other, and are packed as a single token. Duplicate rows are reduced to one.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from callyield.llm.corpus import read_corpus_table, materialize
from callyield.llm.decontamination import drop_contaminated
from callyield.llm.near_duplicates import drop_near_duplicates
from callyield.llm.packing import pack_documents
from callyield.llm.queries import with_checksum
from callyield.llm.secret_scan import redact_secrets
from callyield.llm.toxicity import fit_toxicity


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity classifier on the labelled documents in `sf_dir` and drop the documents it flags."""
    model = fit_toxicity(
        read_corpus_table(spark, sf_dir, "documents"),
        read_corpus_table(spark, sf_dir, "labels"),
        "toxic",
    )
    return model.drop_toxic(docs)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each cluster."""
    return drop_near_duplicates(docs)


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a passage with the benchmark table in `sf_dir`."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def with_secrets_masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping any documents."""
    return redact_secrets(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk the documents, assigning each chunk an offset in a 2,048-token sequence."""
    return with_checksum(pack_documents(docs))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("secrets", with_secrets_masked),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
