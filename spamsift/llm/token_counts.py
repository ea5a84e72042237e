"""Token counts of documents from one count per distinct pre-token, without token ids."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spamsift.llm.storage import stored

#: Pre-tokens more frequent than one in this many are looked up in every task; so there are never more than that.
COMMON = 2_000_000
#: Distinct stretches that a task tallies before it passes them on.
_TALLIED = 500_000
_ASCII_PRE_TOKENS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+", re.ASCII)
_BESIDE_SPACE = re.compile(r" \s|\s ")
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")


class PreTokens:
    """Cuts texts into the pieces that a byte-level tokenizer never merges across."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        added = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, added)) or r"(?!)")

    def stretches(self, text: str) -> tuple[int, list[str], list[str]]:
        """Number of special tokens, stretches without and stretches with a space before them.

        Every lone space begins a new piece, whatever surrounds it; special tokens stand for themselves.
        """
        openings, others = [], []
        parts = self.special.split(text) if "<" in text else [text]
        for part in parts:
            cut = _LONE_SPACE.split(part) if _BESIDE_SPACE.search(part) else part.split(" ")
            openings.append(cut[0])
            others += cut[1:]
        return len(parts) - 1, openings, others

    def of(self, stretch: str) -> list[str]:
        if stretch.isascii():
            return _ASCII_PRE_TOKENS.findall(stretch)
        return [stretch[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(stretch)]

    def n_tokens(self, pre_tokens: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(pre_tokens, add_special_tokens=False)]


@lru_cache(1)
def pre_tokens(path: str) -> PreTokens:
    return PreTokens(path)


def _pre_token_table(texts: DataFrame, tokenizer: str) -> DataFrame:
    """Every distinct pre-token of the corpus with its frequency and its number of tokens."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter, openings, others = pre_tokens(tokenizer), Counter(), Counter()

        def passed_on() -> pa.RecordBatch:
            found = Counter()
            for before, stretches in (("", openings), (" ", others)):
                for stretch, n in stretches.items():
                    for piece in cutter.of(before + stretch):
                        found[piece] += n
                stretches.clear()
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["piece", "n"])

        for batch in batches:
            for text in batch.column("text").to_pylist():
                _, first, rest = cutter.stretches(text or "")
                openings.update(first)
                others.update(rest)
                if len(others) > _TALLIED:
                    yield passed_on()
        yield passed_on()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = pre_tokens(tokenizer)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cutter.n_tokens(batch.column("piece").to_pylist()), pa.int32())], ["piece", "n", "tokens"])

    return (texts.mapInArrow(tally, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
            .mapInArrow(count, "piece string, n long, tokens int"))


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Number of tokens of every whole text, as the tokenizer would give them without added special tokens.

    ``tokenizer`` is the path of a byte-level tokenizer's JSON file, readable on every executor.  Each distinct
    pre-token is tokenized once for the whole corpus.  The common ones are summed where
    the text is read; their number is bounded by ``COMMON``.  The frequencies of all others are joined with the table of
    pre-tokens and summed per document.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns a row per input row: ``doc_id``, ``n_bytes``
    (UTF-8) and ``n_tokens``.  A null text is empty and has no tokens.
    """
    spark = docs.sparkSession
    table = stored(_pre_token_table(docs.select("text"), tokenizer), "pre_tokens")
    total = table.agg(F.sum("n")).first()[0] or 0
    frequent = table.where(F.col("n") * COMMON > F.lit(total)).select("piece", "tokens").toArrow()
    common = spark.sparkContext.broadcast(dict(zip(frequent["piece"].to_pylist(), frequent["tokens"].to_pylist())))

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter, tokens_of = pre_tokens(tokenizer), common.value
        seen: dict[str, tuple[int, list[str]]] = {}

        def split(stretch: str) -> tuple[int, list[str]]:
            pieces = cutter.of(stretch)
            return sum(tokens_of.get(p, 0) for p in pieces), [p for p in pieces if p not in tokens_of]

        for batch in batches:
            sums, rare = [], []
            for text in batch.column("text").to_pylist():
                total, first, rest = cutter.stretches(text or "")
                left: Counter[str] = Counter()
                found = [(*split(stretch), 1) for stretch in first]
                for stretch, n in Counter(rest).items():
                    known_of = seen.get(stretch)
                    if known_of is None:
                        known_of = seen[stretch] = split(" " + stretch)
                    total += n * known_of[0]
                    if known_of[1]:
                        found.append((0, known_of[1], n))
                for tokens, unknown, n in found:
                    total += tokens
                    for piece in unknown:
                        left[piece] += n
                sums.append(total)
                rare.append([{"piece": p, "n": n} for p, n in left.items()])
                if len(seen) > _TALLIED:
                    seen.clear()
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), batch.column("n_bytes"), pa.array(sums, pa.int64()),
                 pa.array(rare, pa.list_(pa.struct([("piece", pa.string()), ("n", pa.int32())])))],
                ["row", "doc_id", "n_bytes", "known", "rare"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text",
                       F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    rows = stored(rows.mapInArrow(known, f"row long, doc_id {id_type}, n_bytes long, known long, "
                                         "rare array<struct<piece: string, n: int>>"), "known_tokens")
    joined = (rows.select("row", F.explode("rare").alias("rare")).select("row", "rare.piece", "rare.n")
              .join(table.select("piece", "tokens"), "piece")
              .groupBy("row").agg(F.sum(F.col("n") * F.col("tokens")).alias("others")))
    return (rows.drop("rare").join(joined, "row", "left")
            .select("doc_id", "n_bytes", (F.col("known") + F.coalesce("others", F.lit(0))).alias("n_tokens")))


def length_report(counts: DataFrame, limit: int = 512) -> DataFrame:
    """Token counts with a mark on documents longer than ``limit``."""
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
