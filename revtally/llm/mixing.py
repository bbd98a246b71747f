"""Mixes sources to target weights by a low-discrepancy schedule.

A source's share of the mix follows its weight, up to ``repeats`` times its own
size; what it cannot fill goes to the others.  The mix is a row of slots.  Slot
``i`` belongs to the source whose part of the unit interval holds the ``i``-th
point of the golden-ratio sequence, so that every stretch of the mix has close
to the target shares.  Each source shuffles its documents and cuts their words
into blocks of equal length; its ``r``-th slot takes its ``r``-th block, and after
the last block the first follows again.

Sums and ranks over a source run in two levels (:func:`frames.running_total`),
so that no source has to fit one task.  The same rows give the same mix.

Documents without words and null texts are never taken.  A null source is a
source like any other, and comes last.  An empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revtally.llm import frames
from revtally.operators.ranking import global_rank

WORD = r"[^\x20\x09-\x0D]"
SPACE = r"[\x20\x09-\x0D]"
WEIGHTS = (5, 2, 1)
BLOCK_WORDS = 1024
ROWS_IN_CHUNK = 1 << 14
CELLS = 1 << 12


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD + "+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: float) -> DataFrame:
    """``(source, s, source_size, target)`` from ``(source, size)``; ``s`` numbers the sources from 1.

    ``weights`` repeat along the sources in order of their names.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = global_rank(totals, [F.col("source").asc_nulls_last()], "s")
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("s") - 1) % len(weights))
    ranked = ranked.select("source", "s", "source_size", weight.alias("weight")).checkpoint()
    wanted = share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    full = repeats * F.col("source_size")
    level, before, filled = 0.0, None, -1
    while before != filled:  # words for each unit of weight, raised until no more sources are filled
        above = full <= level * F.col("weight")
        before, (filled, words, weight) = filled, ranked.agg(
            F.count_if(above), F.sum(F.when(above, full).otherwise(0.0)), F.sum(F.when(above, 0.0).otherwise(F.col("weight")))
        ).first()
        level = (wanted - words) / weight if weight else level
    return ranked.select("source", "s", "source_size", F.least(full, level * F.col("weight")).alias("target"))


def _schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """``(slot, s, block, stop)``: the block of source ``s`` in each slot, used up to word ``stop`` of the source."""
    taken = targets.withColumn("words", F.round("target").cast("bigint")).where("words > 0")
    chunked = taken.withColumn("chunk", F.floor(F.col("s") / ROWS_IN_CHUNK))
    placed = frames.running_total(chunked, "words", [], "chunk", ["s"], "low")
    blocks = F.ceil(F.col("source_size") / block_words)
    passes = F.floor(F.col("words") / F.col("source_size"))
    rest = F.col("words") - passes * F.col("source_size")
    placed = placed.select(
        "s", "source_size", "low", (F.col("low") + F.col("words")).alias("high"), blocks.alias("blocks"),
        (passes * blocks).alias("whole"), rest.alias("rest"), (passes * blocks + F.ceil(rest / block_words)).alias("slots"),
    ).checkpoint()
    total, slots = placed.agg(F.coalesce(F.max("high"), F.lit(0)), F.coalesce(F.sum("slots"), F.lit(0))).first()

    # The sequence in 32-bit steps; a slot meets the sources of its cell of the interval only.
    point = (F.col("id") % (1 << 31)) * 2654435769 % (1 << 32) / float(1 << 32) * total
    points = targets.sparkSession.range(slots).select(F.col("id").alias("slot"), point.alias("point"))
    points = points.withColumn("cell", F.floor(F.col("point") * CELLS / max(total, 1)))
    cells = F.sequence(F.floor(F.col("low") * CELLS / max(total, 1)), F.floor(F.col("high") * CELLS / max(total, 1)))
    spread = placed.select("*", F.explode(cells).alias("_cell"))
    inside = (F.col("cell") == F.col("_cell")) & (F.col("point") >= F.col("low")) & (F.col("point") < F.col("high"))
    drawn = points.join(spread, inside).select("slot", "s", F.lit(1).alias("one"))
    drawn = drawn.withColumn("chunk", F.floor(F.col("slot") / ROWS_IN_CHUNK))
    drawn = frames.running_total(drawn, "one", ["s"], "chunk", ["slot"], "rank").select("slot", "s", "rank").checkpoint()

    # A source that was drawn too seldom gets its last slots at the end.
    seen = drawn.groupBy(F.col("s").alias("_s")).agg(F.count(F.lit(1)).alias("seen"))
    short = placed.join(seen, F.col("s") == F.col("_s"), "left").withColumn("seen", F.coalesce("seen", F.lit(0)))
    late = short.where("seen < slots").select("s", F.explode(F.sequence("seen", F.col("slots") - 1)).alias("rank"))
    every = drawn.union(late.select((F.lit(slots) + F.col("rank")).alias("slot"), "s", "rank"))
    quota = placed.select(F.col("s").alias("_s"), "source_size", "blocks", "whole", "rest", "slots")
    stop = F.when(F.col("rank") < F.col("whole"), F.col("source_size")).otherwise(F.col("rest"))
    return every.join(quota, (F.col("s") == F.col("_s")) & (F.col("rank") < F.col("slots"))).select(
        "slot", "s", (F.col("rank") % F.col("blocks")).alias("block"), stop.alias("stop")
    )


def mix(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, repeats: float = 2.0,
    block_words: int = BLOCK_WORDS, seed: int = 7,
) -> tuple[DataFrame, DataFrame]:
    """Targets, and the mix as ``(slot, row, skip, words)``.

    ``sizes (row, key, source, size)`` is a stored table: ``row`` is unique, and
    documents are shuffled by ``key``, so that equal tables give equal mixes.  A
    slot takes ``words`` words of a document after the first ``skip``.  The mix
    has ``share`` times the words of all documents; no document is taken more
    than ``repeats`` times (a whole number).
    """
    targets = source_targets(sizes, weights, share, repeats)
    chunks = ceil((sizes.count() + 1) / ROWS_IN_CHUNK)
    names = targets.select(F.col("source").alias("_source"), "s")
    rows = sizes.where("size > 0").join(names, F.col("source").eqNullSafe(F.col("_source")))
    rows = rows.select("row", "s", "size", F.xxhash64("key", F.lit(seed)).alias("draw"))
    rows = rows.withColumn("chunk", F.floor((F.col("draw") / float(1 << 64) + 0.5) * chunks))
    rows = frames.running_total(rows, "size", ["s"], "chunk", ["draw", "row"], "start")
    end = F.col("start") + F.col("size")
    blocks = F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))
    pieces = rows.select("row", "s", "start", end.alias("end"), F.explode(blocks).alias("block"))
    low = F.greatest("start", F.col("block") * block_words)
    high = F.least("end", (F.col("block") + 1) * block_words, "stop")
    used = pieces.join(_schedule(targets, block_words), ["s", "block"]).where(high > low)
    return targets, used.select("slot", "row", "start", (low - F.col("start")).alias("skip"), (high - low).alias("words"))


def _sized(docs: DataFrame) -> DataFrame:
    """``docs (_row, ..., text)`` with the columns that :func:`mix` needs besides ``source``."""
    content = F.xxhash64(F.col(frames.ROW)["doc_id"], "text")
    return docs.select("*", F.monotonically_increasing_id().alias("row"), content.alias("key"), n_words(F.col("text")).alias("size"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix of ``docs`` as text: ``slot``, ``place`` within it, and the columns of ``docs``.

    A document that a block cuts appears as parts, each with the words it takes
    and the white space after them.
    """
    sized = _sized(frames.carried(docs, text=F.col("text"), source=F.col("source")))
    rows = frames.staged(sized.withColumn(frames.ROW, F.col(frames.ROW).dropFields("text")), "mixing")
    _, used = mix(rows.select("row", "key", "source", "size"))
    part = F.struct("slot", F.col("start").alias("place"), "skip", "words")
    parts = used.groupBy(F.col("row").alias("_of")).agg(F.collect_list(part).alias("parts"))

    # A text is split into words once, and only if some block cuts it.
    split = F.regexp_extract_all("text", F.lit(f"(?:^{SPACE}+)?{WORD}+{SPACE}*"), F.lit(0))
    words = F.when(F.exists("parts", lambda p: p["words"] < F.col("size")), split)

    def taken(words: Column, p: Column) -> Column:
        cut = F.array_join(F.slice(words, (p["skip"] + 1).cast("int"), p["words"].cast("int")), "")
        text = F.when(p["words"] == F.col("size"), F.col("text")).otherwise(cut)
        return F.struct(p["slot"].alias("slot"), p["place"].alias("place"), text.alias("text"))

    texts = F.flatten(F.transform(F.array(words), lambda w: F.transform("parts", lambda p: taken(w, p))))
    joined = rows.join(parts, F.col("row") == F.col("_of")).select(frames.ROW, F.explode(texts).alias("taken"))
    return frames.unpacked(joined.select(frames.ROW, "taken.*"), "slot", "place", "text")


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document the mix takes: ``(doc_id, size, source_size, target, taken)``, in words."""
    docs = frames.table(spark, base_dir, "documents", "doc_id", "source", "text")
    sized = _sized(frames.carried(docs, text=F.col("text"), source=F.col("source")))
    sizes = frames.staged(sized.select(F.col(frames.ROW)["doc_id"].alias("doc_id"), "row", "key", "source", "size"), "sizes")
    targets, used = mix(sizes)
    taken = used.groupBy(F.col("row").alias("_of")).agg(F.sum("words").alias("taken"))
    targets = targets.withColumnRenamed("source", "_source")
    return (
        sizes.join(taken, F.col("row") == F.col("_of"), "left")
        .join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))
    )
