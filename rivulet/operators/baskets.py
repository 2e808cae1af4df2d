"""What shoppers buy together, and what they may like next."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.clickstream import normalized_behavior
from rivulet.operators.windows import top_k
from rivulet.session import stored

#: How much each action says about a user's taste for an item.
ACTION_WEIGHTS = {"pv": 1.0, "fav": 3.0, "cart": 3.0, "buy": 5.0}


def bought_together(events: DataFrame, k: int = 5, block_items: int = 1000) -> DataFrame:
    """``item_id, rank, other_item_id, buyers``: the ``k`` items that most buyers of an item bought too.

    A user's purchases are cut into blocks of about ``block_items`` items. Each two blocks of a user are
    compared on their own, wherever there is room, so a user who bought everything is not one task.
    """
    bought = events.where(normalized_behavior() == "buy").select("user_id", "item_id").distinct()
    items = bought.agg(F.approx_count_distinct("item_id")).first()[0]
    block = F.pmod(F.xxhash64("item_id"), F.lit(items // block_items + 1))
    blocks = stored(bought.groupBy("user_id", block.alias("block")).agg(F.collect_list("item_id").alias("items")), "baskets")
    other = blocks.select("user_id", F.col("block").alias("other_block"), F.col("items").alias("other_items"))
    pairs = (blocks.join(other, "user_id").where("block <= other_block")
             .repartition("user_id", "block", "other_block")
             .select("block", "other_block", F.explode("items").alias("a"), "other_items")
             .select("block", "other_block", "a", F.explode("other_items").alias("b"))
             .where("block < other_block or a < b"))
    counts = pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.count("*").alias("buyers"))
    both_ways = counts.select(F.inline(F.array(
        F.struct(F.col("a").alias("item_id"), F.col("b").alias("other_item_id"), "buyers"),
        F.struct(F.col("b").alias("item_id"), F.col("a").alias("other_item_id"), "buyers"))))
    return top_k(both_ways, ["item_id"], [F.desc("buyers"), F.asc("other_item_id")], k).select(
        "item_id", F.col("rank").cast("int"), "other_item_id", "buyers")


def numbered(keys: DataFrame, key: str, name: str, part_rows: int = 100_000) -> DataFrame:
    """The distinct values of ``key`` with numbers from 0 without gaps, given out part by part."""
    keys = stored(keys.select(key).where(F.col(key).isNotNull()).distinct(), "keys")
    part = F.pmod(F.xxhash64(key), F.lit(keys.count() // part_rows + 1))
    parted = keys.withColumn("_part", part)
    sizes = parted.groupBy("_part").agg(F.count("*").alias("n"))
    before = sizes.select("_part", (F.sum("n").over(Window.orderBy("_part")) - F.col("n")).alias("before"))
    within = F.row_number().over(Window.partitionBy("_part").orderBy(key)) - 1
    return stored(parted.withColumn("_within", within).join(before, "_part")
                  .select(key, (F.col("before") + F.col("_within")).cast("int").alias(name)), "numbers")


def _action_weight() -> Column:
    behavior = normalized_behavior()
    weights = [F.when(behavior == action, F.lit(weight)) for action, weight in ACTION_WEIGHTS.items()]
    return F.coalesce(*weights, F.lit(0.0))


def recommend(events: DataFrame, k: int = 10, factors: int = 16, rounds: int = 8, panel: int = 200_000,
              seed: int = 0) -> DataFrame:
    """``user_id, rank, item_id, score``: the ``k`` items not bought yet that suit each user's taste best.

    Tastes are learnt by factorising the matrix of users and items, in which all actions count, those
    nearer to a purchase more (:data:`ACTION_WEIGHTS`). Every user with a known action gets ``k`` items, or
    all they have not bought if fewer. Items are compared in panels of at most ``panel``, which bounds memory.
    """
    taste = stored(events.groupBy("user_id", "item_id").agg(
        F.log1p(F.sum(_action_weight())).cast("float").alias("taste"),
        F.max(F.coalesce(normalized_behavior() == "buy", F.lit(False))).alias("bought")).where("taste > 0"), "tastes")
    users, items = numbered(taste, "user_id", "user"), numbered(taste, "item_id", "item")
    known = stored(taste.join(users, "user_id").join(items, "item_id").select("user", "item", "taste", "bought"), "known-tastes")
    if known.isEmpty():
        return taste.select("user_id", F.lit(1).alias("rank"), "item_id", F.col("taste").cast("double").alias("score"))
    model = ALS(rank=factors, maxIter=rounds, regParam=0.05, alpha=10.0, implicitPrefs=True, seed=seed, userCol="user",
                itemCol="item", ratingCol="taste").fit(known)
    bought = known.where("bought").groupBy(F.col("user").alias("id")).agg(F.collect_list("item").alias("bought"))
    profiles = stored(model.userFactors.join(bought, "id", "left"), "profiles")
    found = []
    for start in range(0, items.count(), panel):
        own = model.itemFactors.where((F.col("id") >= start) & (F.col("id") < start + panel)).orderBy("id").toPandas()
        if len(own):
            found.append(stored(_best_of_panel(profiles, own["id"].to_numpy(), np.stack(own["features"]), k), "panel"))
    every = found[0]
    for part in found[1:]:
        every = every.union(part)
    named = every.join(users, "user").join(items, "item")
    return top_k(named, ["user_id"], [F.desc("score"), F.asc("item_id")], k).select(
        "user_id", F.col("rank").cast("int"), "item_id", "score")


def _best_of_panel(profiles: DataFrame, ids: np.ndarray, features: np.ndarray, k: int) -> DataFrame:
    """``user, item, score``: each user's best ``k`` items of one panel, whose ids ascend."""
    shared = profiles.sparkSession.sparkContext.broadcast((ids, features.astype(np.float32)))

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, features = shared.value
        for batch in batches:
            for start in range(0, len(batch), 64):
                rows = batch.iloc[start:start + 64]
                scores = np.stack(rows["features"]).astype(np.float32) @ features.T
                for row, own in enumerate(rows["bought"]):
                    if own is not None:
                        place = np.searchsorted(ids, own)
                        here = place < len(ids)
                        scores[row, place[here][ids[place[here]] == np.asarray(own)[here]]] = -np.inf
                first = np.argpartition(-scores, min(k, len(ids)) - 1, axis=1)[:, :k]
                found = np.take_along_axis(scores, first, 1)
                keep = found > -np.inf
                yield pd.DataFrame({"user": np.repeat(rows["id"].to_numpy(), keep.sum(axis=1)), "item": ids[first[keep]],
                                    "score": found[keep].astype(float)})

    return profiles.mapInPandas(best, "user int, item int, score double")
