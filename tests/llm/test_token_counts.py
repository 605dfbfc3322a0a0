import re

from tokenizers.models import Unigram

from callyield.llm.corpus import materialize
from callyield.llm.token_counts import (
    PrefixTrie,
    UnigramModel,
    count_tokens,
    pre_tokens,
    segment_pre_tokens,
)
from callyield.llm.vocabulary import WordSums
from tests.llm.support import EDGE_CASE_ROWS, collect_by_id, documents, random_text
from tests.support.compare import assert_rows
from tests.support.tables import read_table_rows

TOY_MODEL = UnigramModel(
    {
        " ": -1.0,
        "a": -2.0,
        "b": -2.0,
        "c": -2.0,
        "ab": -2.5,
        "bc": -2.0,
        "abca": -9.0,
        "cc": -4.0,
    }
)


def test_shared_prefixes_share_nodes():
    trie = PrefixTrie(TOY_MODEL)
    assert [trie.insert(word) for word in ("abc", "ab", "abca", "abc")] == [
        (-4.0, 2),
        (-2.5, 1),
        (-6.0, 3),
        (-4.0, 2),
    ]
    assert len(trie) == 5


def test_ties_prefer_fewer_tokens_and_unknown_characters_use_byte_fallback():
    assert PrefixTrie(TOY_MODEL).insert("cc") == (-4.0, 1)
    assert PrefixTrie(TOY_MODEL).insert("a€")[1] == 4


def test_counts_match_reference_unigram_tokenizer(spark, tiny_dir):
    model = UnigramModel.from_sentencepiece()
    min_score = min(model.scores.values())
    pieces = [
        ("<unk>", min_score),
        *((f"<0x{byte:02X}>", min_score) for byte in range(256)),
        *model.scores.items(),
    ]
    reference = Unigram(pieces, 0, True)

    def get_expected_counts(text):
        parts = re.findall(r"\n| [^ \n]*|[^ \n]+", " " + text) if text else []
        return len(parts), sum(len(reference.tokenize(part)) for part in parts)

    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_table_rows(tiny_dir, "documents")
    ] + EDGE_CASE_ROWS
    counts_df = count_tokens(documents(spark, rows), model).drop("log_probability")
    assert_rows(
        counts_df, [(doc_id, *get_expected_counts(text)) for doc_id, text in rows]
    )


def test_broadcast_limit_does_not_affect_totals(spark):
    texts = [random_text(seed % 9, 50) for seed in range(12)]
    docs = documents(spark, [(0, texts[0]), *enumerate(texts)])
    expected = collect_by_id(count_tokens(docs, TOY_MODEL))
    vocabulary = materialize(segment_pre_tokens(docs, TOY_MODEL))
    for limit in (1, 100):
        totals = (
            WordSums(
                docs, pre_tokens, vocabulary, ["n_tokens"], {}, max_common_words=limit
            )
            .totals()
            .collect()
        )
        assert len(totals) == 13 and all(
            row.n_tokens == expected[row.key.doc_id].n_tokens for row in totals
        )


def test_empty_input(spark):
    assert count_tokens(documents(spark, []), TOY_MODEL).collect() == []
