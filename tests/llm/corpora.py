"""Small test corpora. All texts are synthetic."""

import random
from collections import Counter

DOCUMENTS_SCHEMA = "doc_id long, text string"
# Names that collide with the operators' intermediate columns or require quoting.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "words",
    "spans",
    "node",
    "block",
    "score",
    "kept",
    "n_tokens",
    "extra_0",
    "Text",
    "a.b",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic text whose word sequences are very unlikely to recur with another seed."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ren", "sto", "vé", "zu", "ßa", "the", "or"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f "),
    (4, "one"),
    (5, "ONE"),
    (6, generate_text(1, 120)),
    (6, generate_text(1, 120)),
    (7, generate_text(2, 80)),
    (7, generate_text(3, 90)),
    (None, generate_text(4, 70)),
    (None, generate_text(2, 80)),
    (None, None),
    (-(2**63), "a" * 3000),
    (2**63 - 1, "ab " * 700),
    (8, generate_text(5, 30_000)),
    (9, "Line one\nline two\r\nline two\r\n\n \n \nLine one\nline two"),
    (10, "İstanbul ΟΔΟΣ é́ x  y　\n z  w \x1c \x85 \x00 😀👍🏽 漢字漢字 it's  'll  "),
    (11, "a <|endoftext|> b<|endoftext|><|startoftext|>  <|endoftext|>\n\n"),
    (12, "12345 67.89 $$$ <<>> #*%&|"),
    (13, "😀" * 400 + " " + generate_text(6, 40)),
]


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *[f"{index}" for index in range(len(CONFLICTING_COLUMN_NAMES))]
    ).toDF(*df.columns, *CONFLICTING_COLUMN_NAMES)


def to_multiset(rows) -> Counter:
    """Convert rows or a DataFrame to a multiset, recursively replacing lists with tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(to_hashable, rows.collect() if hasattr(rows, "collect") else rows)
    )
