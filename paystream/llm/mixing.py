"""Mixing sources to target weights.

Each source is a stream of words in a fixed pseudorandom order of its documents, cut into
blocks of equal length. The mix is a sequence of slots, dealt over output shards; every slot
draws a source, so that each shard holds multinomial counts of its sources, and takes that
source's next block under a pseudorandom permutation of the block numbers. A source that is
used more than once goes through a new permutation on each pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paystream.llm.common import WORD, fingerprint, running_start, stored

BLOCK_WORDS = 256
SHARD_SLOTS = 8192
MAX_PASSES = 3
# Parts into which each source's documents are dealt for running sums.
LAYOUT_BUCKETS = 4096
# Rounds of the permutation.
ROUNDS = 20
# Cells of a lookup of numbers in consecutive ranges.
CELLS = 1024


def sized_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Id, source, number of words (null: 0) and a hash that orders the documents."""
    return docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                       F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                       fingerprint(id_col, text_col).alias("spread"))


def source_targets(sizes: DataFrame, weights: DataFrame, share: float = 1.0, max_passes: int = MAX_PASSES) -> DataFrame:
    """Words that the mix takes from each source: ``source, source_no, source_size, target``.

    The mix has ``share`` times the words of all sources, divided by weight. No target
    exceeds ``max_passes`` times its source; what is cut off goes to the others by weight.
    The sources fill up in the order of room per weight, so one pass over that order finds
    the level at which the rest shares. Sources without a weight get none.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rows = (
        totals.join(weights.select(F.col("source").alias("_source"), "weight"), F.col("source").eqNullSafe(F.col("_source")), "left")
        .select("source", "source_size", F.coalesce(F.col("weight"), F.lit(0)).cast("double").alias("weight"))
        .withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
        .withColumn("room", F.when(F.col("weight") > 0, F.col("source_size") * F.lit(float(max_passes))).otherwise(0.0))
        .withColumn("fills_at", F.when(F.col("weight") > 0, F.col("room") / F.col("weight")).otherwise(0.0))
    )
    every = Window.partitionBy()
    before = Window.orderBy("fills_at", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) * F.lit(float(share)) - F.coalesce(F.sum("room").over(before), F.lit(0.0))
    heavy = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (
        rows.withColumn("level", F.when(heavy > 0, left / heavy))
        .withColumn("level", F.min(F.when(F.col("level") < F.col("fills_at"), F.struct("fills_at", "source_no", "level"))).over(every)["level"])
        .select("source", "source_no", "source_size",
                F.least(F.col("room"), F.coalesce(F.col("level") * F.col("weight"), F.col("room"))).alias("target"))
    )


def _in_ranges(values: DataFrame, value: str, ranges: DataFrame, start: str, length: str, total: int) -> DataFrame:
    """Joins each value below ``total`` with the range that holds it; ranges follow one another.

    Both sides meet in cells of equal width, so this is an equality join with at most
    ``CELLS`` rows more than there are ranges.
    """
    width = max(1, -(-total // CELLS))
    cells = ranges.where(F.col(length) > 0).withColumn(
        "_cell", F.explode(F.sequence(F.floor(F.col(start) / width), F.floor((F.col(start) + F.col(length) - 1) / width))))
    return (
        values.withColumn("_cell", F.floor(F.col(value) / width)).join(cells, "_cell")
        .where((F.col(value) >= F.col(start)) & (F.col(value) < F.col(start) + F.col(length))).drop("_cell")
    )


def permuted(index: Column, length: Column, *key: Column) -> Column:
    """Where a keyed pseudorandom permutation of ``0 .. length-1`` sends ``index``.

    A swap-or-not shuffle: each round pairs x with k - x and swaps the pair or not, which
    is a permutation for any length.
    """
    def swap(x: Column, r: Column) -> Column:
        other = F.pmod(F.xxhash64(*key, r) - x, length)
        return F.when(F.xxhash64(*key, r, F.greatest(x, other)).bitwiseAND(F.lit(1)) == 1, other).otherwise(x)

    return F.aggregate(F.array(*[F.lit(r) for r in range(ROUNDS)]), index.cast("long"), swap)


def mix_slots(targets: DataFrame, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS, seed: int = 7) -> DataFrame:
    """The mix: one row per slot with ``shard, slot, source_no, pass, block, words``.

    ``words`` is how much of the block the slot takes: all of it, but for the last slot of a
    source, which stops at the target. Each slot draws its source with the probability of the
    source's share; draws beyond a source's share pass to sources drawn too rarely, so that
    the whole mix meets its targets while each shard keeps its random counts.
    """
    spark = targets.sparkSession
    size, want = F.col("source_size"), F.col("want")
    plan = (
        targets.withColumn("want", F.round("target").cast("long")).where((size > 0) & (want > 0))
        .withColumn("blocks", F.ceil(size / block_words))
        .withColumn("slots", F.floor(want / size) * F.col("blocks") + F.ceil((want % size) / block_words))
        .withColumn("slot_start", F.coalesce(
            F.sum("slots").over(Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    )
    plan = stored(plan.select("source_no", "source_size", "want", "blocks", "slots", "slot_start"), "mix-plan")
    total = plan.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]

    slots = spark.range(total).select("id", F.floor(F.col("id") / shard_slots).alias("shard"),
                                      F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(max(total, 1))).alias("draw"), F.lit(1).alias("one"))
    drawn = _in_ranges(slots, "draw", plan, "slot_start", "slots", total).select("id", "shard", "source_no", "one")
    turns = stored(running_start(drawn, ["source_no"], "shard", ["id"], "one", "turn").select("id", "shard", "source_no", "turn"), "mix-draws")

    # Sources drawn too often or too rarely; the numbers of either side follow one another.
    line = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    over, under = F.greatest(F.col("draws") - F.col("slots"), F.lit(0)), F.greatest(F.col("slots") - F.col("draws"), F.lit(0))
    balance = stored(
        plan.join(turns.groupBy("source_no").agg(F.count("*").alias("draws")), "source_no", "left")
        .withColumn("draws", F.coalesce("draws", F.lit(0)))
        .withColumn("spare_start", F.coalesce(F.sum(over).over(line), F.lit(0)))
        .withColumn("lack_start", F.coalesce(F.sum(under).over(line), F.lit(0))).withColumn("lack", under), "mix-balance")
    spare = turns.join(balance.select("source_no", "slots", "spare_start"), "source_no")
    moved = spare.where(F.col("turn") >= F.col("slots")).select(
        "id", "shard", (F.col("spare_start") + F.col("turn") - F.col("slots")).alias("lack_no"))
    lacking = balance.select("source_no", "draws", "lack", "lack_start")
    n_lacking = balance.agg(F.coalesce(F.sum("lack"), F.lit(0))).first()[0]
    moved = _in_ranges(moved, "lack_no", lacking, "lack_start", "lack", n_lacking).select(
        "id", "shard", "source_no", (F.col("draws") + F.col("lack_no") - F.col("lack_start")).alias("turn"))
    final = spare.where(F.col("turn") < F.col("slots")).select("id", "shard", "source_no", "turn").unionByName(moved)

    # The last, shorter block of a source comes last in each pass, so a partial pass takes whole blocks.
    whole = F.floor(size / block_words)
    in_pass = F.col("turn") % F.col("blocks")
    full = F.when(in_pass < whole, F.lit(block_words)).otherwise(size % block_words)
    last = (F.col("turn") == F.col("slots") - 1) & (want % size > 0)
    return final.join(plan, "source_no").select(
        F.col("shard"), (F.col("id") % shard_slots).alias("slot"), "source_no",
        F.floor(F.col("turn") / F.col("blocks")).alias("pass"),
        F.when(in_pass < whole, permuted(in_pass, whole, F.lit(seed), F.col("source_no"), F.floor(F.col("turn") / F.col("blocks"))))
        .otherwise(whole).alias("block"),
        F.when(last, want % size - in_pass * block_words).otherwise(full).cast("long").alias("words"))


def document_layout(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Adds ``source_no`` and ``start``, the document's first word in its source's stream."""
    numbered = sizes.join(targets.select(F.col("source").alias("_source"), "source_no", "source_size", "target"),
                          F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    return running_start(numbered.withColumn("bucket", F.pmod("spread", F.lit(LAYOUT_BUCKETS))),
                         ["source_no"], "bucket", ["spread", "id", "size"], "size", "start").drop("bucket")


def mix_pieces(layout: DataFrame, slots: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The parts of documents that fill the slots, by block number.

    Columns: ``id, spread, source_no, start, size`` of the document, ``pass, shard, slot``, and
    ``first`` and ``words``: the part's first word in the document and its length.
    """
    held = layout.where(F.col("size") > 0).select(
        "id", "spread", "source_no", "start", "size",
        F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words))).alias("block"))
    taken = slots.withColumnRenamed("words", "taken")
    begin = F.greatest(F.col("start"), F.col("block") * block_words)
    end = F.least(F.col("start") + F.col("size"), F.col("block") * block_words + F.col("taken"))
    return (
        held.join(taken, ["source_no", "block"])
        .select("id", "spread", "source_no", "start", "size", "pass", "shard", "slot", (begin - F.col("start")).alias("first"), (end - begin).alias("words"))
        .where(F.col("words") > 0)
    )


def mixture_report(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                   block_words: int = BLOCK_WORDS, share: float = 1.0, max_passes: int = MAX_PASSES, seed: int = 7) -> DataFrame:
    """How much of each document the mix takes: one row per input row.

    Columns: the id, ``size`` in words, ``source``, ``source_size``, ``target`` of its source,
    and ``taken`` words, repeats counted; at most ``max_passes`` times the size.

    A null source is a source of its own, a null or empty text has no words and is never
    taken, repeated rows count as often as they occur, and other columns are ignored.
    """
    sizes = stored(sized_documents(docs, id_col, text_col, source_col), "mix-sizes")
    targets = stored(source_targets(sizes, weights, share, max_passes), "mix-targets")
    layout = document_layout(sizes, targets)
    taken = (
        mix_pieces(layout, mix_slots(targets, block_words, seed=seed), block_words)
        .groupBy("source_no", "start").agg(F.sum("words").alias("taken")).withColumn("some", F.lit(True))
    )
    return (
        layout.withColumn("some", F.col("size") > 0).join(taken, ["source_no", "start", "some"], "left")
        .select(F.col("id").alias(id_col), "size", "source", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    )


def mix_documents(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                  block_words: int = BLOCK_WORDS, share: float = 1.0, max_passes: int = MAX_PASSES, seed: int = 7) -> DataFrame:
    """The mix as documents: the columns of ``docs``, one row per document and pass that takes any of it.

    A document taken whole keeps its text as it is; of others, the words that the mix takes
    stay, each with the white space after it. An ``n_chars`` column follows the text. Null,
    empty and repeated rows are treated as in ``mixture_report``.
    """
    sizes = stored(sized_documents(docs, id_col, text_col, source_col), "mix-sizes")
    targets = stored(source_targets(sizes, weights, share, max_passes), "mix-targets")
    layout = document_layout(sizes, targets)
    copy = Window.partitionBy("id", "spread")
    numbered = layout.where(F.col("size") > 0).withColumn("copy", F.row_number().over(copy.orderBy("source_no", "start"))).select("source_no", "start", "copy")
    parts = (
        mix_pieces(layout, mix_slots(targets, block_words, seed=seed), block_words)
        .groupBy("id", "spread", "source_no", "start", "size", "pass")
        .agg(F.sort_array(F.collect_list(F.struct("first", "words"))).alias("parts"), F.sum("words").alias("taken"))
        .join(numbered, ["source_no", "start"])
        .select(F.col("id"), "spread", "copy", "parts", (F.col("taken") == F.col("size")).alias("whole"))
    )
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), fingerprint(id_col, text_col).alias("spread"))
    rows = rows.withColumn("copy", F.row_number().over(copy.orderBy(F.lit(0))))
    text = F.col("row")[text_col]
    words = F.regexp_extract_all(text, F.lit(r"([^\x20\x09-\x0D]+[\x20\x09-\x0D]*)"), F.lit(1))
    cut = F.array_join(F.flatten(F.transform("parts", lambda p: F.slice(F.col("words"), p["first"].cast("int") + 1, p["words"].cast("int")))), "")
    mixed = (
        rows.join(parts, (rows["id"].eqNullSafe(parts["id"])) & (rows["spread"] == parts["spread"]) & (rows["copy"] == parts["copy"]))
        .select("row", "parts", "whole", F.when(~F.col("whole"), words).alias("words"))
        .select("row", F.when(F.col("whole"), text).otherwise(cut).alias("taken_text"))
    )
    out = {text_col: F.col("taken_text"), "n_chars": F.length("taken_text").cast("long")}
    return mixed.select(*[out.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
