import os
import random

import pytest

SYLLABLES = ["ther", "in", "on", "eaux", "ción", "st", "ung", "a", "re", "lo"]


def prose(rng: random.Random, n: int) -> str:
    """Invented words, made up for the tests."""
    return " ".join("".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_texts():
    """Texts with the shapes that break things: made up, not taken from anywhere."""
    rng = random.Random(5)
    long = prose(rng, 3000)
    return [None, "", "   ", " \n\t x", "one", "two words", "a  b   c ", "x" * 5000, "ab " * 400, long, long, long + " more",
            "THE the The", "日本語のテキスト", "é é ﬁ 😀 ▁ \x00", "it's 12 o'clock!!", "-- !! ??"] + [prose(rng, n) for n in (3, 30, 90, 200)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts as documents, the last row repeated, with columns named like those the operators add."""
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", len(t or ""), "ids", 1)
            for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows + rows[-1:], "doc_id long, text string, lang string, source string, n_chars int, ids string, component_id int")
