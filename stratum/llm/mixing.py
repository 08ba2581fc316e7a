"""Mixing sources to target weights by balanced sampling (the cube method).

A source whose target is r times its size takes every document floor(r) times
and a sample with the remaining probability once more. The sample is balanced:
probabilities move along directions that change neither the expected number of
documents nor of words, until each is 0 or 1. Groups of bounded size do so in
parallel; the two or three documents that a group can't settle go on to the next
tier, and only a source's last few are rounded.
"""

from __future__ import annotations

import itertools
import random
import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratum.llm.common import WORD, documents, saved
from stratum.session import run_dir

EPS = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """``source``, ``source_size``, ``n_docs`` and ``target`` from rows of ``source`` and ``size``.

    Sources in code-point order, null last, take the weights in turn and share the
    sum of all sizes. No target exceeds ``most`` times its source's size; the excess
    goes to the others by weight. One row per source is all that meets in one task.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    each = totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    # Sources reach their limit in the order of size by weight, so running sums tell the share where the first one stays below.
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    share = ((F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
             / F.sum("weight").over(after))
    limit = most * F.col("source_size").cast("double")
    open_ = each.withColumn("share", F.when(limit > share * F.col("weight"), share))
    first = F.first("share", ignorenulls=True).over(everything)
    return open_.select("source", "source_size", "n_docs", F.coalesce(F.least(first * F.col("weight"), limit), limit).alias("target"))


def flight(chances: list[float], sizes: list[int], pick: random.Random) -> list[float]:
    """Moves ``chances`` to 0 or 1, all but two at most, keeping their sum and their sum weighted by size."""
    chances, open_ = list(chances), []
    for new in range(len(chances)):
        if EPS < chances[new] < 1 - EPS:
            open_.append(new)
        if len(open_) < 3:
            continue
        a, b, c = open_
        way = (sizes[c] - sizes[b], sizes[a] - sizes[c], sizes[b] - sizes[a])
        way = way if any(way) else (1, -1, 0)
        up = min((1 - chances[i]) / w if w > 0 else -chances[i] / w for i, w in zip(open_, way) if w)
        down = min(chances[i] / w if w > 0 else (chances[i] - 1) / w for i, w in zip(open_, way) if w)
        step = up if pick.random() * (up + down) < down else -down
        for i, w in zip(open_, way):
            chances[i] = min(1.0, max(0.0, chances[i] + step * w))
        open_ = [i for i in open_ if EPS < chances[i] < 1 - EPS]
    return [float(round(x)) if x <= EPS or x >= 1 - EPS else x for x in chances]


def land(chances: list[float], sizes: list[int]) -> list[float]:
    """Rounds the last open chances to the words nearest to what they stood for, then exchanges one document if that comes nearer."""
    open_ = [i for i, x in enumerate(chances) if 0 < x < 1]
    want = sum(chances[i] * sizes[i] for i in open_)
    best = min(itertools.product((0.0, 1.0), repeat=len(open_)),
               key=lambda way: abs(sum(x * sizes[i] for x, i in zip(way, open_)) - want))
    chances = list(chances)
    for i, x in zip(open_, best):
        chances[i] = x
    over = sum(x * sizes[i] for x, i in zip(best, open_)) - want
    order = np.argsort(sizes, kind="stable")
    taken = np.array(chances)[order] > 0.5
    ins, outs = order[taken], order[~taken]
    if len(ins) and len(outs):
        size = np.array(sizes, float)
        at = np.searchsorted(size[outs], size[ins] - over)
        for near in (np.minimum(at, len(outs) - 1), np.maximum(at - 1, 0)):
            left = np.abs(over - size[ins] + size[outs[near]])
            k = int(left.argmin())
            if left[k] < abs(over):
                chances[ins[k]], chances[outs[near[k]]] = 0.0, 1.0
                break
    return chances


def _settler(tier: int, last: bool, seed: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Settles the chances of one group, the largest documents first, so that small ones are left over."""
    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "key"], ascending=[False, True], kind="stable")
        first = rows.iloc[0]
        pick = random.Random(zlib.crc32(f"{seed} {tier} {first.source} {first.key}".encode()))
        sizes = rows["size"].tolist()
        chances = flight(rows["chance"].tolist(), sizes, pick)
        return rows.assign(chance=land(chances, sizes) if last else chances)

    return settle


def balanced_sample(units: DataFrame, folder: str, group_rows: int = 4096, seed: int = 0) -> DataFrame:
    """``units`` with ``chance`` settled to 0 or 1; columns: ``key`` (a number that spreads rows over groups), ``doc_id`` (text), ``source``, ``size``,
    ``n_docs`` (rows of the source) and ``chance``.

    Equal input gives an equal sample.
    """
    schema = units.schema
    most, tier, settled = units.agg(F.max("n_docs")).first()[0] or 0, 0, []
    while True:
        last = most <= group_rows

        groups = F.greatest(F.lit(1), F.ceil(F.col("n_docs") / group_rows))
        group = F.pmod(F.xxhash64("key", F.lit(tier)), groups)
        done = saved(units.groupBy("source", group.alias("group")).applyInPandas(_settler(tier, last, seed), schema), f"{folder}/tier-{tier}")
        if last:
            return _all([*settled, done])
        is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
        settled.append(done.where(~is_open))
        # A group leaves two open chances at most.
        units = done.where(is_open).withColumn("n_docs", (2 * F.ceil(F.col("n_docs") / group_rows)).cast("long"))
        most, tier = 2 * -(-most // group_rows), tier + 1


def _all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def mix(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: tuple[float, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """How often each document enters the mix: ``doc_id``, ``size`` in words, ``source_size``, ``target``, ``copies`` and ``taken`` words.

    A null or empty text has size 0 and adds no words. A null source is a source of its own, the last.
    Rows that repeat an id count as documents of their own. ``folder`` takes the intermediate tables.
    """
    key = F.xxhash64(F.coalesce(F.col(id_col).cast("string"), F.monotonically_increasing_id().cast("string")))
    sizes = saved(docs.select(key.alias("key"), F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                              F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("long").alias("size")), f"{folder}/sizes")
    targets = saved(source_targets(sizes, weights, most), f"{folder}/targets")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    wanted = targets.withColumn("ratio", ratio).withColumn("whole", F.floor(F.col("ratio") + EPS))
    wanted = wanted.select(F.col("source").alias("of"), "source_size", "n_docs", "target", "whole",
                           F.greatest(F.lit(0.0), F.col("ratio") - F.col("whole")).alias("chance"))
    same = F.col("source").eqNullSafe(F.col("of"))
    # As text, a null among the ids leaves the others exact.
    units = sizes.join(wanted, same).select("key", F.col("doc_id").cast("string"), "source", "size", "n_docs", "chance")
    chosen = balanced_sample(units, folder)
    return (chosen.select(F.col("doc_id").cast(sizes.schema["doc_id"].dataType), "source", "size", F.col("chance").alias("once")).join(wanted, same)
            .withColumn("copies", (F.col("whole") + F.col("once")).cast("int"))
            .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """The share of every document in a mix of all sources by weights 1, 2, 3 in turn."""
    return mix(documents(spark, root), run_dir(spark, "mixing"))
