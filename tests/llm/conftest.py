"""Small documents that the tests make up, odd rows among them."""

from __future__ import annotations

import os
import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size long, code string"


def prose(seed: int, words: int, line: int = 12) -> str:
    """Made-up words in lines; equal seeds give equal texts."""
    rng = random.Random(seed)
    made = ["".join(rng.choice("aeioubdklmnrst") for _ in range(rng.randint(2, 7))) for _ in range(words)]
    return "\n".join(" ".join(made[i:i + line]) for i in range(0, words, line))


def rows(texts, sources=("a", "b", "c")):
    """Documents with two extra columns whose names the operators use themselves."""
    return [
        (i, t, "en", sources[i % len(sources)], None if t is None else len(t), 7, "x")
        for i, t in enumerate(texts)
    ]


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, short, long, accented, control and symbol texts, and a repeated one."""
    return [
        None, "", " \n\t ", "one", "Two words", "naïve Ünïcode ΣΑΣ 東京 \U0001f600!", "a\x1cb\xa0c  d e\n\n f",
        "it's <|endoftext|> here  <|startoftext|>", "x" * 5000, "### && || <<>>", prose(1, 30000), prose(2, 60),
        prose(2, 60), "A a A a " * 40,
    ]


@pytest.fixture(scope="session")
def make(spark):
    return lambda texts, **more: spark.createDataFrame(rows(texts, **more), COLUMNS)


@pytest.fixture(scope="session")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return lambda name: os.path.join(folder, name)
