"""Mix document sources to target weights along a low-discrepancy schedule.

Weights turn into word quotas. Each source's documents are put in a shuffled
order, repeated as often as the quota needs, and cut into blocks of equal word
counts. The schedule spreads the blocks: its slots are the van der Corput
points in order of their index, each source owns a share of the unit interval
in proportion to its blocks, and the n-th slot whose point falls into that
share takes the source's n-th block. Any stretch of the mix therefore holds the
sources in nearly their target proportions.

With 2**k points the first 2**k van der Corput numbers are exactly the
multiples of 1/2**k, so a source's share always holds at least as many points
as it has blocks and no block is left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from framebox.llm.rows import file_place
from framebox.session import materialize

SPACE = r"[ \t-\r]+"
WEIGHTS = (5, 2, 1)
_CHUNK = 4096  # slots ranked together
_BUCKET = 2048  # documents placed together, on average


def count_words(text: str) -> Column:
    """Number of words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.size(F.filter(F.split(F.col(text), SPACE), lambda w: w != "")), F.lit(0)).cast("bigint")


def running_total(df: DataFrame, group: str, bucket: str, order: list, value: str, out: str) -> DataFrame:
    """Add ``out``, the sum of ``value`` over earlier rows of the same ``group``, ordered by ``bucket`` and then ``order``.

    Rows are summed per bucket first, so a window never holds more than one
    bucket's rows or one group's buckets.
    """
    sums = df.groupBy(group, bucket).agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(group, bucket, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0))).join(starts, [group, bucket]).withColumn(
        out, F.col("_start") + F.col("_inside")).drop("_start", "_inside")


def quotas(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = 3) -> DataFrame:
    """Word targets per source: adds ``source_no`` and ``target`` to ``source, source_size`` (one row per source).

    Sources in code point order, NULL last, take ``weights`` in turn and share
    the total size in that proportion. No target exceeds ``most_repeats`` times
    its source's size; what that leaves over is shared out again by weight.

    Filling sources up by their ratio of limit to weight solves this in one
    pass: a source is at its limit exactly if the level reached without it and
    all tighter ones is still at least its own ratio. The windows here span one
    row per source.
    """
    ordered = Window.orderBy(F.col("source").isNull(), "source")
    cycle = F.array(*map(F.lit, weights))
    weighed = sizes.withColumn("source_no", F.row_number().over(ordered) - 1).withColumn(
        "weight", F.element_at(cycle, (F.col("source_no") % len(weights) + 1).cast("int")).cast("double")).withColumn(
        "limit", (most_repeats * F.col("source_size")).cast("double"))
    tightest = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    earlier, here_on = tightest.rowsBetween(Window.unboundedPreceding, -1), tightest.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))) / F.sum("weight").over(here_on)
    levels = weighed.withColumn("level", level).withColumn("full", F.col("limit") <= F.col("level") * F.col("weight"))
    # the first source below its limit sets the level of all that follow
    final = F.min(F.when(~F.col("full"), F.struct(F.col("limit") / F.col("weight"), "source_no", "level"))).over(Window.partitionBy())
    return levels.withColumn("target", F.when(F.col("full"), F.col("limit")).otherwise(final["level"] * F.col("weight"))).select(
        "source", "source_no", "source_size", "target")


def reverse_bits(value: Column, bits: int) -> Column:
    """The lowest ``bits`` bits of a bigint in reverse order: the van der Corput number of that index, times 2**bits."""
    masks = [(1, 0x5555555555555555), (2, 0x3333333333333333), (4, 0x0F0F0F0F0F0F0F0F), (8, 0x00FF00FF00FF00FF), (16, 0x0000FFFF0000FFFF)]
    for shift, mask in masks:
        low = F.lit(mask).cast("bigint")
        value = F.shiftright(value, shift).bitwiseAND(low).bitwiseOR(F.shiftleft(value.bitwiseAND(low), shift))
    value = F.shiftrightunsigned(value, 32).bitwiseOR(F.shiftleft(value, 32))
    return F.shiftrightunsigned(value, 64 - bits) if bits else F.lit(0).cast("bigint")


def schedule(plan: DataFrame, block_words: int) -> DataFrame:
    """``source_no, block, slot``: where in the mix each block goes. ``plan`` has ``source_no, words``."""
    by_number = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    blocks = plan.select("source_no", F.ceil(F.col("words") / block_words).alias("blocks")).where("blocks > 0").select(
        "source_no", "blocks", F.coalesce(F.sum("blocks").over(by_number), F.lit(0)).alias("first"))
    total = blocks.agg(F.sum("blocks")).first()[0] or 0
    bits = max(0, total - 1).bit_length()
    points = 1 << bits
    bound = lambda blocks_before: F.ceil(blocks_before.cast("decimal(38,0)") * points / max(1, total)).cast("bigint")
    owned = blocks.select("source_no", "blocks", bound(F.col("first")).alias("low"), (bound(F.col("first") + F.col("blocks")) - 1).alias("high"))
    # a large source's points are listed in two steps, so no task expands them all
    chunks = owned.select("*", F.explode(F.sequence(F.floor(F.col("low") / _CHUNK), F.floor(F.col("high") / _CHUNK))).alias("part")).repartition("source_no", "part")
    point = F.explode(F.sequence(F.greatest("low", F.col("part") * _CHUNK), F.least("high", (F.col("part") + 1) * _CHUNK - 1)))
    slots = chunks.select("source_no", "blocks", point.alias("point")).select("source_no", "blocks", reverse_bits(F.col("point"), bits).alias("slot"))
    ranked = running_total(slots.withColumn("part", F.floor(F.col("slot") / _CHUNK)).withColumn("one", F.lit(1)), "source_no", "part", ["slot"], "one", "block")
    return ranked.where("block < blocks").select("source_no", "block", "slot")


def mix(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = 3, block_words: int = 8192, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of ``sized`` documents: ``row_no`` (distinct), ``doc_id``, ``source``, ``size`` in words.

    ``sized`` must read the same rows every time (a table or a checkpoint).
    Returns the quotas per source (see ``quotas``) and the pieces of the mix:
    ``row_no, repeat`` (from 0), ``slot``, and ``first_word, n_words``, the part
    of the document that the slot takes. A source's last piece is cut at its
    quota, so a source yields its target rounded down.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(quotas(sizes, weights, most_repeats).withColumn("words", F.floor("target")))
    buckets = max(1, sized.count() // _BUCKET)
    order = F.xxhash64(F.lit(seed), "doc_id")
    numbered = sized.where("size > 0").join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        "row_no", "doc_id", "size", "source_no", "source_size", "words", order.alias("order"), F.pmod(order, F.lit(buckets)).alias("bucket"))
    placed = running_total(numbered, "source_no", "bucket", ["order", "doc_id", "size", "row_no"], "size", "at")
    # the source repeats end to end until its quota is full
    repeated = placed.select("*", F.explode(F.sequence(F.lit(0), F.lit(most_repeats))).alias("repeat")).withColumn(
        "start", F.col("repeat") * F.col("source_size") + F.col("at")).withColumn("end", F.least(F.col("start") + F.col("size"), F.col("words"))).where("start < end")
    cut = repeated.select("*", F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("end") - 1) / block_words))).alias("block"))
    low, high = F.greatest("start", F.col("block") * block_words), F.least("end", (F.col("block") + 1) * block_words)
    pieces = cut.join(schedule(targets, block_words), ["source_no", "block"]).select(
        "row_no", "repeat", "slot", (low - F.col("start")).alias("first_word"), (high - low).alias("n_words"))
    return targets, pieces


def taken_words(docs: DataFrame, **options) -> DataFrame:
    """How much of every document the mix takes.

    ``docs`` has ``doc_id, text, source``; further options are those of
    ``mix``. Returns ``doc_id, source, size, source_size, target, taken, slot``
    for every row, repeated rows included; ``taken`` counts repeats and
    ``slot`` is the document's first place in the mix. Empty texts have size 0
    and are never taken.
    """
    sized = materialize(docs.select("doc_id", "source", count_words("text").alias("size")).withColumn("row_no", F.monotonically_increasing_id()))
    targets, pieces = mix(sized, **options)
    taken = pieces.groupBy("row_no").agg(F.sum("n_words").alias("taken"), F.min("slot").alias("slot"))
    by_source = targets.select(F.col("source").alias("of"), "source_size", "target")
    return sized.join(taken, "row_no", "left").join(by_source, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "slot")


def first_words(text: Column, n: Column) -> Column:
    """``text`` up to the end of its ``n``-th word."""
    body = F.regexp_replace(text, "^" + SPACE, "")
    rest = F.element_at(F.split(body, SPACE, n + 1), -1)
    return F.regexp_replace(F.left(body, F.length(body) - F.length(rest)), SPACE + "$", "")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents, with all columns of ``docs``: one row for each time a document is taken, in the order of the slots.

    ``docs`` is read from files (``spark.read``), and its rows are told apart by
    their place in these. A document cut at its source's quota ends there with
    the last word taken.
    """
    rows = docs.select(F.struct("*").alias("doc"), file_place().alias("row_no"))
    sized = materialize(rows.select("row_no", "doc.doc_id", "doc.source", count_words("doc.text").alias("size")))
    _, pieces = mix(sized, **options)
    copies = pieces.groupBy("row_no", "repeat").agg(F.sum("n_words").alias("words"), F.min("slot").alias("slot"))
    copies = copies.join(sized.select("row_no", "size"), "row_no")
    text = F.when(F.col("words") < F.col("size"), first_words(F.col("doc.text"), F.col("words").cast("int"))).otherwise(F.col("doc.text"))
    mixed = rows.join(copies, "row_no").repartitionByRange("slot", "row_no").sortWithinPartitions("slot", "row_no")
    return mixed.select(*[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])
