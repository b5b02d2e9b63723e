"""Near-duplicate embedding vectors by random planes.

Each pass hashes every vector to a few bits, the sides of random planes it lies
on, and compares all vectors that share them. Two vectors fall on the same side
of a plane with a probability that depends on their angle alone, so the number
of passes that finds a pair holds for any table, however crowded its vectors
are. Crowding only costs comparisons; it is measured on a sample, and the number
of bits is the one with the least work. Vectors that share their bits with many
others are compared in blocks by several tasks.

Links of all passes are united into groups, and every group is then compared in
full, so that the number of links of a vector is exact within its group.

Equal vectors are collapsed first and count as links of one another.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framebox.operators.components import component_roots
from framebox.session import broadcast_if_bounded, materialize

_BITS = 62
_BLOCK = 1024
_SAMPLE = 2048
_COPY = 500  # comparisons that take as long as dealing out one vector


def passes_needed(bits: int, threshold: float, missed: float = 0.02) -> int:
    """Passes after which a pair just at the threshold has shared all ``bits`` once with probability ``1 - missed``."""
    meet = (1 - math.acos(threshold) / math.pi) ** bits
    return math.ceil(math.log(missed) / math.log1p(-meet)) if meet < 1 else 1


def best_bits(sample: list[np.ndarray], vectors: int, threshold: float) -> int:
    """The number of bits that finds the near-duplicates among ``vectors`` with the least work, judged by a random sample."""
    size = np.array([len(v) for v in sample])
    agree = np.zeros((len(sample), len(sample)))  # vectors of different length never meet
    for d in np.unique(size):
        at = np.flatnonzero(size == d)
        x = _unit(pd.Series([sample[i] for i in at]))
        agree[np.ix_(at, at)] = 1 - np.arccos(np.clip(x @ x.T, -1, 1)) / math.pi
    agree = agree[np.triu_indices(len(sample), 1)]
    share, work = (agree > 0).astype(float), []
    for bits in range(_BITS + 1):
        work.append(passes_needed(bits, threshold) * (_COPY + vectors * (share.mean() if len(share) else 0) / 2))
        share *= agree
    return int(np.argmin(work))


def _unit(vectors: pd.Series) -> np.ndarray:
    x = np.array(vectors.tolist(), np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)  # keeps squares of extreme values finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _clusters(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest linked row of each of ``n`` rows."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _block_pairs(rows: DataFrame) -> DataFrame:
    """Deal each row to all pairs ``low, high`` of its own ``block`` with one of the ``blocks`` of its group."""
    own = rows.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    return own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other", "blocks")


def shared_bit_links(vectors: DataFrame, threshold: float, bits: int, passes: int, seed: int = 5) -> DataFrame:
    """Links ``u, v`` between rows of ``vectors`` (``id, vector``), enough to connect all pairs that were found.

    Vectors of different length are never compared.
    """

    @F.pandas_udf("array<bigint>")
    def keys(column: pd.Series) -> pd.Series:
        out = np.empty(len(column), object)
        size = column.map(len).to_numpy()
        for d in np.unique(size):
            at = np.flatnonzero(size == d)
            planes = np.random.default_rng([seed, d]).normal(size=(d, passes * bits))
            sides = (_unit(column.iloc[at]) @ planes > 0).reshape(len(at), passes, bits)
            out[at] = list(sides @ (1 << np.arange(bits, dtype=np.int64)))
        return pd.Series(out)

    meeting = ["turn", "size", "key"]
    group = [*meeting, "low", "high"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def links(rows: pd.DataFrame, cuts: np.ndarray) -> pd.DataFrame:
            ids, vectors, u, v = rows["id"].to_numpy(), rows["vector"], [], []
            for start, end in zip(cuts, cuts[1:]):
                if end - start > 1:
                    x = _unit(vectors.iloc[start:end])
                    left, right = np.nonzero(np.triu(x @ x.T >= threshold, 1))
                    if len(left):
                        root = _clusters(len(x), left, right)
                        linked = np.flatnonzero(root != np.arange(len(x)))
                        u.append(ids[start + root[linked]])
                        v.append(ids[start + linked])
            return pd.DataFrame({"u": np.concatenate(u), "v": np.concatenate(v)} if u else {"u": [], "v": []}, dtype="int64")

        held = None  # the last group, which may go on in the next batch
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            of = rows[group].to_numpy()
            cuts = np.concatenate([[0], np.flatnonzero((of[1:] != of[:-1]).any(axis=1)) + 1])
            yield links(rows, cuts)
            held = rows.iloc[cuts[-1]:]
        if held is not None:
            yield links(held, np.array([0, len(held)]))

    dealt = vectors.select("id", "vector", F.size("vector").alias("size"), F.posexplode(keys("vector")).alias("turn", "key"))
    crowded = materialize(dealt.groupBy(meeting).count().where(F.col("count") > _BLOCK).select(
        *meeting, F.ceil(F.col("count") / _BLOCK).cast("int").alias("blocks")))
    placed = dealt.join(broadcast_if_bounded(crowded, 1 << 20), meeting, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    sorted_groups = _block_pairs(placed).select("id", "vector", *group).repartition(*group).sortWithinPartitions(*group)
    return sorted_groups.mapInPandas(compare, "u bigint, v bigint").distinct()


def count_links(members: DataFrame, threshold: float) -> DataFrame:
    """``id, links``: the copies of other vectors of the same group at or above the threshold.

    ``members`` has ``id, vector, copies, root``. Groups are cut into blocks
    by hash, and each task compares two blocks, so no group lands in one task.
    """
    blocks = members.groupBy("root").agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("blocks"))
    paired = _block_pairs(members.join(blocks, "root")).select("root", "id", "vector", "copies", "block", "low", "high")
    spread = paired.repartition("root", "low", "high")  # the join leaves a whole group in one task

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        size = group["vector"].map(len)
        out = []
        for _, part in group.groupby(size):
            x, copies = _unit(part["vector"]), part["copies"].to_numpy()
            close = x @ x.T >= threshold
            np.fill_diagonal(close, False)
            if group["low"].iloc[0] != group["high"].iloc[0]:
                close &= part["block"].to_numpy()[:, None] != part["block"].to_numpy()
            out.append(pd.DataFrame({"id": part["id"], "links": close @ copies}))
        return pd.concat(out)

    return spread.groupBy("root", "low", "high").applyInPandas(compare, "id bigint, links bigint").groupBy("id").agg(F.sum("links").alias("links"))


def near_duplicate_groups(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Link vectors with a cosine of at least ``threshold`` and group what is linked.

    Takes ``vec_id, embedding`` and returns one row per input row: ``vec_id``,
    ``n_links`` (other rows linked directly), ``component_id`` (the smallest
    vec_id of the group) and ``kept`` (whether that is the row itself). Vectors
    that are NULL, empty or zero, or hold NULL or non-finite components, link
    with nothing.
    """
    e = F.col("embedding")
    broken = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    sound = e.isNotNull() & ~F.coalesce(F.exists(e, broken), F.lit(True)) & F.exists(e, lambda x: x != 0)
    sound = F.coalesce(sound, F.lit(False))
    # two independent hashes stand for a vector
    rows = materialize(vectors.select("vec_id", sound.alias("sound"), F.xxhash64("embedding").alias("h1"), F.xxhash64(F.lit(1), "embedding").alias("h2")))
    firsts = vectors.where(sound).groupBy(F.xxhash64("embedding").alias("h1"), F.xxhash64(F.lit(1), "embedding").alias("h2")).agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.any_value("embedding").alias("vector"))
    distinct = materialize(firsts)
    known = distinct.where("id IS NOT NULL")
    sample = [np.array(r.vector) for r in known.select("vector").orderBy(F.xxhash64("id")).limit(_SAMPLE).collect()]
    bits = best_bits(sample, known.count(), threshold)
    found = shared_bit_links(known.select("id", "vector"), threshold, bits, passes_needed(bits, threshold))
    roots = materialize(component_roots(found).withColumnRenamed("node", "id"))
    links = count_links(known.join(roots, "id").select("id", "vector", "copies", "root"), threshold)
    groups = distinct.select("h1", "h2", "id", "copies").join(roots, "id", "left").join(links, "id", "left").select(
        "h1", "h2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.coalesce("root", "id").alias("root"), F.lit(True).alias("sound"))
    return rows.join(groups, ["h1", "h2", "sound"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("root", "vec_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
