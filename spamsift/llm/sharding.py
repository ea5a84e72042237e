"""Deal documents into shards of nearly equal size, keeping equal texts together."""

from __future__ import annotations

import heapq
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Small groups are dealt as bundles; a shard holds about so many.
_BUNDLES = 256
#: Rows numbered by one task.
_CHUNK_ROWS = 20_000


def least_loaded(weights: list[tuple[int, str]], shards: int) -> dict[str, int]:
    """Longest processing time first: the heaviest group left goes to the shard with the least weight."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for weight, group in sorted(weights, reverse=True):
        load, shard = heapq.heappop(loads)
        placed[group] = shard
        heapq.heappush(loads, (load + weight, shard))
    return placed


def deal_into_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Give every document a shard and a place in it.

    A document's size is its text's UTF-8 bytes plus 1.  Documents with equal texts form a group that stays
    together.  Groups heavier than 1/256 of a shard are scheduled one by one; lighter ones are first
    bundled by a hash of the text.  Either kind numbers at most ``256 * shards``, whatever the input.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns a row per input row: ``doc_id``,
    ``size``, ``text_crc32``, ``shard`` and ``slot`` (0, 1, ... without gaps in each shard).  A null text
    counts as an empty one.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                        F.concat_ws("-", F.hex(F.xxhash64(text)), F.hex(F.crc32(text)), F.octet_length(text)).alias("text_key"))
    bundles = _BUNDLES * shards
    bundle = F.concat(F.lit("bundle "), F.pmod(F.xxhash64("text_key"), F.lit(bundles)))
    groups = sized.groupBy("text_key").agg(F.sum("size").alias("weight"), F.count("*").alias("n"))
    total = sized.agg(F.sum("size"), F.count("*")).first()
    heavy = F.col("weight") * bundles > F.lit(total[0] or 0)
    weights = groups.groupBy(F.when(heavy, F.col("text_key")).otherwise(bundle).alias("dealt")).agg(F.sum("weight").alias("weight"))
    placed = least_loaded([(r["weight"], r["dealt"]) for r in weights.collect()], shards)
    plan = spark.createDataFrame(list(placed.items()), "dealt string, shard int")
    own = F.broadcast(plan.where("dealt not like 'bundle %'").select(F.col("dealt").alias("text_key"), F.col("shard").alias("own")))
    bundled = F.broadcast(plan.where("dealt like 'bundle %'").select("dealt", F.col("shard").alias("shared")))
    chunks = max(1, math.ceil(total[1] / shards / _CHUNK_ROWS))
    dealt = (sized.join(own, "text_key", "left").withColumn("dealt", bundle).join(bundled, "dealt", "left")
             .select("doc_id", "size", "text_crc32", F.coalesce("own", "shared").alias("shard"),
                     F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(chunks)).cast("int").alias("chunk")))
    # A slot is the number of rows in the shard's earlier chunks plus the place in its own chunk.
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy("shard", "chunk").agg(F.count("*").alias("rows"))
               .select("shard", "chunk", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before")))
    place = F.row_number().over(Window.partitionBy("shard", "chunk").orderBy("doc_id", "text_crc32", "size")) - 1
    return (dealt.withColumn("place", place).join(offsets, ["shard", "chunk"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place")).alias("slot")))


def shard_table(dealt: DataFrame) -> DataFrame:
    """The shards with the law that holds for them: sizes in bytes are near equal."""
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
