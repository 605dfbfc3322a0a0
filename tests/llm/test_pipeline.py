"""End-to-end tests for the corpus pipeline. The toxic phrase and the credential are synthetic."""

import corpus_pipeline
from callyield.llm.corpus import materialize
from callyield.operators.frames import create_local_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    random_text,
)


def write_corpus(spark, corpus_dir, rows, labels, benchmark_items):
    docs = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs.write.parquet(f"{corpus_dir}/documents.parquet")
    create_local_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    create_local_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_affects_only_expected_documents(spark, tmp_path):
    rows = [
        (
            100 + seed,
            random_text(100 + seed, 200) + " blarg snorf" * 3 * (seed % 4 == 0),
        )
        for seed in range(80)
    ]
    rows += [
        (200, rows[1][1]),
        (201, replace_random_words(rows[2][1], 1, 1)),
        (202, random_text(202, 50) + " " + random_text(999, 12)),
        (203, random_text(203, 50) + " password: n0t-a-real-one-42"),
        *EDGE_CASE_ROWS,
    ]
    labels = [(100 + seed, int(seed % 4 == 0)) for seed in range(60)]
    corpus_dir = write_corpus(
        spark, tmp_path, rows, labels, [(1, random_text(999, 30))]
    )

    docs, dropped_ids = spark.read.parquet(f"{corpus_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        input_df, docs = docs, materialize(stage(spark, docs, corpus_dir))
        dropped_ids[name] = {
            row.doc_id
            for row in input_df.select("doc_id")
            .exceptAll(docs.select("doc_id"))
            .collect()
        }
        assert docs.dtypes == input_df.dtypes or name == "packing"
    assert dropped_ids == {
        "toxicity": set(range(100, 180, 4)),
        "near_duplicates": {200, 201, 2, 5, None},
        "decontamination": {202},
        "secrets": set(),
        "packing": set(),
    }
    redacted_row = input_df.where("doc_id = 203").first()
    assert (redacted_row.text, redacted_row.n_chars) == (
        random_text(203, 50) + " [SECRET]",
        len(redacted_row.text),
    )


def test_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )
