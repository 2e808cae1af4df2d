"""Each sensor's readings as a series: slow drifts, even steps in time, and quantiles of any span.

All take finite readings (``seq, id, timestamp, temperature``) and split a sensor's series over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.prefix import span_chunk
from rivulet.operators.sensors import DEFAULT_SEQ_SPAN

MINUTE, HOUR, DAY = 60_000, 3_600_000, 86_400_000
#: Size of a quantile summary. At 1000, ranks are within 0.4% of the readings in nearly all cases.
SUMMARY_SIZE = 1000


def drift_alerts(readings: DataFrame, slack: float = 4.0, limit: float = 40.0,
                 span: int = DEFAULT_SEQ_SPAN) -> DataFrame:
    """``seq, id, direction, drift``: where a sensor's summed deviation from its mean passes ``limit``.

    Two sums per sensor take up how far each reading lies above ('up') or below ('down') the mean, less
    ``slack``, and never fall below 0. A row comes each time a sum rises above ``limit``.

    Such a sum equals the plain running total less its lowest point so far (0 included), and both of
    these can be taken chunk by chunk: a chunk needs only the value at the end of the one before.
    """
    means = readings.groupBy("id").agg(F.avg("temperature").alias("_mean"))
    above = F.col("temperature") - F.col("_mean")
    steps = readings.join(means, "id").select(
        "id", "seq", span_chunk("seq", span).alias("_chunk"),
        F.inline(F.array(F.struct(F.lit("up").alias("direction"), (above - slack).alias("step")),
                         F.struct(F.lit("down").alias("direction"), (-above - slack).alias("step")))))
    part = ["id", "direction", "_chunk"]
    in_order = Window.partitionBy(*part).orderBy("seq")
    upto = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = (steps.withColumn("_total", F.sum("step").over(upto))
             .withColumn("_lowest", F.min("_total").over(upto)))

    before = (Window.partitionBy("id", "direction").orderBy("_chunk")
              .rowsBetween(Window.unboundedPreceding, -1))
    chunks = (local.groupBy(*part).agg(F.max_by("_total", "seq").alias("_total"), F.min("_lowest").alias("_lowest"))
              .withColumn("_base", F.coalesce(F.sum("_total").over(before), F.lit(0.0)))
              .withColumn("_floor", F.col("_base") + F.col("_lowest"))
              .select(*part, (F.col("_base") - F.least(F.lit(0.0), F.coalesce(F.min("_floor").over(before), F.lit(0.0))))
                      .alias("_start")))
    drift = F.col("_total") + F.greatest(F.col("_start"), -F.col("_lowest"))
    return (local.join(chunks, part).withColumn("drift", drift)
            .withColumn("_before", F.coalesce(F.lag("drift").over(in_order), F.col("_start")))
            .where((F.col("drift") > limit) & (F.col("_before") <= limit))
            .select("seq", "id", "direction", "drift"))


def on_grid(readings: DataFrame, step: int = MINUTE, longest_gap: int = HOUR, span: int = DAY) -> DataFrame:
    """``id, timestamp, temperature`` at every multiple of ``step`` between a sensor's readings.

    Values lie on the straight line between the readings before and after, which may be ``longest_gap``
    apart at most; at a reading's own time its value counts alone. Of readings with equal
    timestamps the one with the largest ``seq`` counts. Times are epoch milliseconds.

    Each reading goes to its own ``span`` of time and, if it is near the start of one, to the span before too,
    so that every reading finds the next one within its span. ``span`` must be longer than the gap.
    """
    time = F.col("timestamp")
    own, reached = (F.floor(t / span) for t in (time, F.try_subtract(time, F.lit(longest_gap))))
    dealt = (readings.groupBy("id", "timestamp").agg(F.max_by("temperature", "seq").alias("temperature"))
             .withColumn("_own", own).withColumn("_span", F.explode(F.array_distinct(F.array(own, reached)))))
    following = Window.partitionBy("id", "_span").orderBy("timestamp")
    pairs = (dealt.withColumn("_next", F.lead(F.struct("timestamp", "temperature")).over(following))
             .where(F.col("_own") == F.col("_span")))
    near = F.try_subtract(F.col("_next.timestamp"), time) <= longest_gap
    first = F.try_add(time, F.pmod(-F.pmod(time, F.lit(step)), F.lit(step)))
    last = F.when(near, F.col("_next.timestamp") - 1).otherwise(time)
    share = (F.col("_at") - time) / (F.col("_next.timestamp") - time)
    line = F.col("temperature") + (F.col("_next.temperature") - F.col("temperature")) * share
    return (pairs.withColumn("_last", last).where(first <= F.col("_last"))
            .withColumn("_at", F.explode(F.sequence(first, F.col("_last"), F.lit(step).cast("long"))))
            .select("id", F.col("_at").alias("timestamp"),
                    F.when(F.col("_at") == time, F.col("temperature")).otherwise(line).alias("temperature")))


def daily_summaries(readings: DataFrame, size: int = SUMMARY_SIZE) -> DataFrame:
    """``day, id, summary``: one quantile sketch for each sensor and UTC date of ``arrived_at``.

    A summary's size depends on ``size``, hardly on the number of readings. Summaries of any days can be merged.
    """
    return readings.groupBy(F.to_date("arrived_at").alias("day"), "id").agg(
        F.kll_sketch_agg_double("temperature", F.lit(size)).alias("summary"))


def quantiles(summaries: DataFrame, shares: dict[str, float], first_day: str | None = None,
              last_day: str | None = None) -> DataFrame:
    """``id, readings`` and a column for each of ``shares`` (name to share of readings below it).

    Only summaries are read, from ``first_day`` to ``last_day``, both included and open if null.
    Each value is the temperature of a reading.
    """
    if first_day:
        summaries = summaries.where(F.col("day") >= F.lit(first_day).cast("date"))
    if last_day:
        summaries = summaries.where(F.col("day") <= F.lit(last_day).cast("date"))
    merged = summaries.groupBy("id").agg(F.kll_merge_agg_double("summary").alias("_all"))
    return merged.select("id", F.kll_sketch_get_n_double("_all").alias("readings"),
                         *[F.kll_sketch_get_quantile_double("_all", F.lit(share)).alias(name)
                           for name, share in shares.items()])
