"""All stages in a row over a small folder of tables."""

import random

import corpus_pipeline
from tokenizers import Tokenizer

from spamsift.llm.queries import tokenizer_file
from spamsift.llm.quality import COMMON_WORDS


def prose(seed, n=120):
    """Words made up for the test, every third a common one."""
    draw = random.Random(seed)
    return " ".join(draw.choice(COMMON_WORDS["en"]) if i % 3 == 0 else "".join(draw.choices("abcdefghij", k=5)) for i in range(n))


def test_what_is_left_after_all_stages(spark, tmp_path):
    copied, shared, item = prose("copy"), prose("shared", 60), prose("item", 30)
    texts = {i: prose(i) for i in range(40)} | {100: copied, 101: copied, 102: copied + " end", 103: None, 104: "too short",
             105: prose(105) + " " + shared, 106: prose(106) + " " + shared, 107: prose(107) + " " + item}
    rows = [(i, text, "en", "a", len(text or "")) for i, text in texts.items()] + [(0, texts[0], "en", "a", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {}
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        found[r.doc_id] = found.get(r.doc_id, 0) + r.length
    whole = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    left = {i: texts[i] for i in [*range(40), 100]} | {105: prose(105), 106: prose(106)}
    assert found == {i: len(whole.encode(text, add_special_tokens=False).ids) + 1 for i, text in left.items()}


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
