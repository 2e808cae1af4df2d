"""How visitors move through a web site: ranks of its pages, and the paths they often take.

Both take requests (``seq, ip, event_time, url``). A visitor is an ip; a page is a url without its query.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.prefix import ROWS_BEFORE, chunked_running, span_chunk
from rivulet.session import stored

VISIT_GAP = 1800
_CHUNK_SECONDS = 3600


def in_order(requests: DataFrame) -> DataFrame:
    """``seq, ip, t, page`` and ``before``: time, page and seq of the ip's request before this one."""
    pages = requests.select("seq", "ip", F.unix_seconds("event_time").alias("t"),
                            F.substring_index("url", "?", 1).alias("page"))
    return _with_before(pages)


def _with_before(pages: DataFrame) -> DataFrame:
    return chunked_running(pages, ["ip"], ["t", "seq"], span_chunk("t", _CHUNK_SECONDS),
                           {"before": ("last", F.struct("t", "page", "seq"))}, ROWS_BEFORE)


def page_importance(requests: DataFrame, follow: float = 0.85, gap: int = VISIT_GAP, precision: float = 1e-5,
                    steps_per_job: int = 5) -> DataFrame:
    """``page, importance``: the chance that an endless visitor is at a page.

    The visitor follows a step that others took with chance ``follow``, each as often as it was taken, and
    else goes to any page; so too from a page that nobody left. Importance sums to 1.

    Importance is proportional to a weight: 1 plus what arrives from other pages, each of which passes on its
    weight times ``follow``, dealt to its steps. Weights start at 1 and only grow; rounds go on until none
    grows by more than ``precision`` of itself. A page without arrivals stays at 1 and needs no row.
    """
    ordered = stored(in_order(requests), "page-requests")
    pages = ordered.groupBy("page").agg(F.min("seq").alias("node"))
    moved = (F.col("t") - F.col("before.t") < gap) & (F.col("page") != F.col("before.page"))
    steps = ordered.where(moved).groupBy(F.col("before.page").alias("source"), "page").agg(F.count("*").alias("n"))
    leaving = steps.groupBy("source").agg(F.sum("n").alias("leaving"))
    pages = stored(pages, "pages")
    links = stored(
        steps.join(leaving, "source").join(pages, "page")
        .join(pages.select(F.col("page").alias("source"), F.col("node").alias("start")), "source")
        .select("start", F.col("node").alias("end"), (F.lit(follow) * F.col("n") / F.col("leaving")).alias("share")), "links")

    weights = stored(links.select(F.col("end").alias("node"), F.lit(1.0).alias("weight")).distinct(), "page-weights")
    while True:
        before, moving = weights, weights
        for _ in range(steps_per_job):
            arriving = links.join(moving.withColumnRenamed("node", "start"), "start", "left")
            moving = arriving.groupBy(F.col("end").alias("node")).agg(
                (1 + F.sum(F.col("share") * F.coalesce("weight", F.lit(1.0)))).alias("weight"))
        weights = stored(moving, "page-weights")
        grown = weights.join(before.withColumnRenamed("weight", "old"), "node").agg(F.max(F.col("weight") / F.col("old"))).first()[0]
        if (grown or 1) - 1 < precision:
            break
    weighed = pages.join(weights, "node", "left").select("page", F.coalesce("weight", F.lit(1.0)).alias("weight"))
    total = weighed.agg(F.sum("weight")).first()[0]
    return weighed.select("page", (F.col("weight") / F.lit(total)).alias("importance"))


def frequent_paths(requests: DataFrame, gap: int = VISIT_GAP, least_times: int = 2,
                   one_in: int = 100_000) -> DataFrame:
    """``path, times``: pages that follow each other directly in at least ``least_times`` places.

    Paths have two pages or more, any length. They must also occur once in ``one_in`` requests. Visits end
    after ``gap`` seconds; a page requested again right away counts once.

    A path that is one page longer can only be frequent where a frequent path ends and another ended
    one page earlier. So each round joins the ends of frequent paths with those just before them, and works on
    fewer rows than the last. A path is known by the least ``seq`` at which it ends.
    """
    ordered = stored(in_order(requests), "page-requests")
    least = max(least_times, -(-ordered.count() // one_in))
    continues = F.coalesce(F.col("t") - F.col("before.t") < gap, F.lit(False))
    kept = (ordered.withColumn("starts", ~continues).where(F.col("starts") | (F.col("page") != F.col("before.page")))
            .drop("before"))
    visits = _with_before(kept).select("seq", F.when(~F.col("starts"), F.col("before.seq")).alias("previous"), "page")

    visits = stored(visits, "visits")
    known = visits.groupBy("page").agg(F.count("*").alias("times"), F.min("seq").alias("code")).where(F.col("times") >= least)
    ends = stored(visits.join(known.select("page", "code"), "page"), "path-ends")
    known = stored(known.select("code", F.array("page").alias("path"), "times"), "paths")
    found = [known.limit(0)]
    while True:
        earlier = ends.select(F.col("seq").alias("previous"), F.col("code").alias("head"))
        longer = stored(ends.join(earlier, "previous"), "longer-paths")
        counts = (longer.groupBy("head", F.col("code").alias("tail"))
                  .agg(F.count("*").alias("times"), F.min("seq").alias("code"), F.first("page").alias("page"))
                  .where(F.col("times") >= least))
        counts = stored(counts, "path-counts")
        if counts.isEmpty():
            break
        heads = known.select(F.col("code").alias("head"), "path")
        known = stored(counts.join(heads, "head").select("code", F.array_append("path", F.col("page")).alias("path"), "times"), "paths")
        found.append(known)
        ends = longer.withColumnRenamed("code", "tail").join(counts.select("head", "tail", "code"), ["head", "tail"]).select(
            "seq", "previous", "page", "code")
    return reduce(DataFrame.union, found).select("path", "times")
