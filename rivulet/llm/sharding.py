"""Global random order of a table, written as equal shards: the two-pass external shuffle.

Pass one scatters the rows over buckets that fit in memory, by a seeded hash of what identifies a
row. Pass two shuffles each bucket (Spark's ``shuffle`` is Fisher-Yates) and writes it. Since
rows reach buckets at random and are in random order inside them, the buckets laid end to end are
one random permutation of the table, which is cut into shards of equal row counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.session import work_dir


def _text_size(text: Column) -> Column:
    return F.octet_length(F.coalesce(text, F.lit(""))) + 1


def _own_columns(docs: DataFrame) -> list[str]:
    return [name for name in docs.columns if name not in ("shard", "slot")]


def write_shards(docs: DataFrame, path: str, shards: int, row_key: list[Column], seed: int = 0,
                 bucket_bytes: int = 16 << 20, size_column: str = "text") -> None:
    """Write all rows of ``docs`` below ``path`` in a seeded random order, one folder a shard.

    Shards are folders ``shard=0`` to ``shard=<shards - 1>``; their row counts differ by one at
    most. The column ``slot`` numbers a shard's rows from 0 without gaps; it and ``shard`` replace
    columns of these names in ``docs``. All other columns are written as they are, whatever they
    hold. An empty table writes an empty folder.

    ``row_key`` must tell rows apart and be the same each time the input is read: a unique id,
    or a file's path and row number. Rows with equal keys share a bucket, so keys that repeat
    without bound would fill one task. Null is a key like any other. ``bucket_bytes`` bounds the
    text one bucket holds on average; a task holds a few times that in memory.
    """
    rows, size = docs.agg(F.count("*"), F.sum(_text_size(F.col(size_column)).cast("long"))).first()
    buckets = max(1, -(-(size or 0) // bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), *row_key), F.lit(buckets)).alias("_bucket")
    counts = docs.select(bucket).groupBy("_bucket").count()
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))

    # Sorting first makes the order a matter of seed and data, not of which task finished first.
    record = F.struct(F.xxhash64(F.lit(seed + 1), *row_key).alias("_order"), F.struct(*_own_columns(docs)).alias("_row"))
    scattered = docs.select(bucket, record.alias("_record")).groupBy("_bucket").agg(
        F.collect_list("_record").alias("_records"))
    by_order = F.array_sort("_records", lambda a, b: F.when(a["_order"] < b["_order"], -1)
                            .when(a["_order"] > b["_order"], 1).otherwise(0))
    shuffled = (scattered.join(starts, "_bucket")
                .select("_start", F.posexplode(F.shuffle(by_order, seed)).alias("_at", "_record")))

    least, longer = divmod(rows, shards)  # the first ``longer`` shards have one row more
    place, cut = F.col("_start") + F.col("_at"), longer * (least + 1)
    early = place < cut
    shard = F.when(early, F.floor(place / (least + 1))).otherwise(longer + F.floor((place - cut) / max(least, 1)))
    slot = F.when(early, place % (least + 1)).otherwise((place - cut) % max(least, 1))
    (shuffled.select("_record._row.*", slot.cast("long").alias("slot"), shard.cast("int").alias("shard"))
     .write.partitionBy("shard").parquet(path))


def read_shards(spark: SparkSession, path: str, docs: DataFrame) -> DataFrame:
    """The rows written by :func:`write_shards` from ``docs``, with ``slot`` and ``shard``."""
    schema = docs.select(*_own_columns(docs), F.lit(0).cast("long").alias("slot"),
                         F.lit(0).alias("shard")).schema
    return spark.read.schema(schema).parquet(path)


def shard_manifest(docs: DataFrame, shards: int, row_key: list[Column], seed: int = 0) -> DataFrame:
    """Write ``docs`` (``doc_id``, ``text``) as shards in the shared work folder and list them.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard`` read from the files:
    ``size`` is the text's UTF-8 length plus 1 and the checksum is that of the written text
    (null counts as empty). ``law`` names what holds for the shards: equal ``rows``. Adding a
    shard deals all rows anew, so ``grown_shard`` is null.
    """
    path = work_dir(docs.sparkSession, "shards")
    write_shards(docs, path, shards, row_key, seed)
    return read_shards(docs.sparkSession, path, docs).select(
        "doc_id", _text_size(F.col("text")).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
