import os

import pytest
from pyspark.sql import Row

#: Odd documents made up for the tests: nulls, blanks, repeats, ties, long words, text beyond ASCII, other columns.
PASSAGE = " ".join(f"word{i}" for i in range(60))
TEXTS = [
    None, "", " \n\t ", "one", "Une élève naïve, 日本語 text… fin", PASSAGE, PASSAGE, PASSAGE.upper(), "start " + PASSAGE + " end",
    "x" * 5000, "a b " * 600, "don't  stop\n\nnow <|endoftext|> it's\x1c 12 345", "alpha beta\nalpha beta\n" * 20,
    "Released under the MIT License. Licensed under CC BY-NC 4.0.",
    "This work is licensed under the GNU General Public License, version 3.", *(f"{PASSAGE} tail{i}" for i in range(5)),
]


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [Row(doc_id=i, text=t, lang=["en", None, "xx"][i % 3], n_words="clash", batch=1.5, bucket=None) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words string, batch double, bucket int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
