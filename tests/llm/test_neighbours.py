import pytest

from callyield.llm import neighbours
from callyield.llm.neighbours import partition_into_blocks, lead_in_block
from tests.llm.support import documents


@pytest.mark.parametrize("max_broadcast_rows", [0, 1000])
def test_splits_skewed_ids_into_blocks_preserving_order(
    spark, monkeypatch, as_if_large, max_broadcast_rows
):
    monkeypatch.setattr(neighbours, "MAX_BLOCK_ROWS", 20)
    monkeypatch.setattr(neighbours, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    doc_ids = [None] * 100 + [300] * 100 + list(range(-1000, 1000, 23))
    rows = [(doc_id, f"text {i}") for i, doc_id in enumerate(doc_ids)]
    blocks_df = partition_into_blocks(documents(spark, rows + rows[150:152]))
    results = (
        blocks_df.withColumn("next", lead_in_block("text"))
        .where("NOT guest")
        .orderBy("key")
        .collect()
    )

    texts = [row.text for row in results]
    block_ids = [row.block for row in results]
    assert len(results) == len(rows) + 2 and max(map(block_ids.count, block_ids)) <= 20
    assert sorted((row.text, row.next) for row in results) == sorted(
        zip(texts, texts[1:] + texts[:1])
    )
