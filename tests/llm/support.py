"""Helpers for building synthetic test corpora."""

import random

from callyield.operators.frames import create_local_df

SYLLABLES = "ka lo mi ren tus va po shi del ur an fe go bri ze".split()

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key text_key words spans found redacted unwanted place verdict mesh anchors root phase score lot".split()


def random_text(seed, num_words):
    """Generate `num_words` random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_random_words(text, seed, num_edits):
    """Replace `num_edits` randomly chosen words in the text with new ones."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (4, "?!"),
    (None, random_text(1, 30)),
    (None, None),
    (5, random_text(2, 40)),
    (5, random_text(2, 40)),
    (5, random_text(3, 12)),
    (-(2**63), "Grüße aus İzmir, 東京タワー 😀 ΟΔΟΣ\x00end"),
    (2**63 - 1, "x" * 30_000),
    (6, random_text(4, 60_000)),
]


def documents(spark, rows, num_partitions=3):
    """Build a DataFrame from (doc_id, text) tuples or plain texts, with extra columns to expose name collisions."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    df = create_local_df(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS))


def collect_by_id(df, id_col="doc_id"):
    """Collect rows into a dict keyed by `id_col`, which must be unique."""
    return {row[id_col]: row for row in df.collect()}


def sorted_ids(rows):
    """Return the first field of each row, sorted by string value to handle nulls."""
    return sorted((row[0] for row in rows), key=str)
