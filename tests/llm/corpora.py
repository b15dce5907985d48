"""Synthetic corpora for the tests."""

import random
from collections import Counter

from pyspark.sql.functions import lit

from tests.helpers import create_df

# Names that the operators use for intermediate columns, plus two that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "carried_0",
        "carried_1",
        "doc_rank",
        "text_hash",
        "words",
        "lines",
        "count",
        "block",
        "group",
        "node",
    ),
    *(
        "draw",
        "stripe",
        "before",
        "first",
        "unique",
        "col",
        "score_0",
        "a.b",
        "with `tick`",
    ),
)


def generate_text(seed, num_words, per_line=8):
    """Generate lines of random words that are unlikely to repeat."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghijklmnoprstué", k=rng.randint(3, 8)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + per_line])
        for start in range(0, num_words, per_line)
    )


def split_words(text):
    return [word.decode() for word in (text or "").encode().split()]


def get_doc_rank(doc_id):
    return float("inf") if doc_id is None else doc_id


SHARED_TEXT = generate_text("shared", 240)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "one"),
    (5, "ONE"),
    (6, "no break here \x1c 😀 É \x00 end\r\n"),
    (7, SHARED_TEXT),
    (7, SHARED_TEXT),
    (7, generate_text("same id", 60)),
    (8, SHARED_TEXT),
    (-9, f"{generate_text('before', 40)}\n{SHARED_TEXT}"),
    (None, SHARED_TEXT),
    (None, generate_text("nameless", 60)),
    (None, None),
    (10, generate_text("long", 150_000)),
    (11, "again " * 30_000),
    (12, "x" * 300_000),
    (2**62, ""),
]


def create_documents_df(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` rows with optional trailing ``source`` and ``lang`` values."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return create_df(
        spark, padded_rows, "doc_id long, text string, source string, lang string"
    )


def with_conflicting_columns(docs):
    return docs.select(*(lit(name).alias(name) for name in CONFLICTING_COLUMNS), "*")


def assert_conflicting_columns_preserved(rows):
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def count_rows_by(rows, *columns):
    return Counter(tuple(row[name] for name in columns) for row in rows)
