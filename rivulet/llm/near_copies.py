"""Near-copies by an exact Jaccard join of word shingles: the grouped prefix join.

Order all shingles the same way, rare ones first. Two sets that are similar enough then share a
shingle among their first few. Documents whose first shingles and set size are the same form one
group; only groups that share a shingle are paired, and the members of a pair are then compared.

Classes of near-copies can be large, and all their pairs are never listed. A first round compares
each group with a few of those it shares a shingle with: some neighbours, and the least edited one,
which is close to more of its class than any other. That ties most of each class together. A second round pairs only what is still in different classes, without exception, so
that no link between classes is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.common import stored
from rivulet.llm.components import components
from rivulet.llm.words import hash_windows, hash_words, mix

SHINGLE_WORDS = 5
_CHUNK_BYTES = 2 << 20
#: Shingles are counted in so many chunks together, and are common there if one of so many
#: different documents has them.
_COUNTED_CHUNKS, _COMMON = 4, 500
#: Neighbours that the first round compares each group with, for each shingle they share.
_ORDERS = 2
#: Hashes by which the second round sees that a pair shares an earlier shingle.
_SEEDS = 3
#: The bitmap that spares documents outside all pairs a shuffle has at most two to this power of 64-bit words.
_BITMAP_POWER = 20
#: Stands for a null id, so that it sorts after all others.
_NO_ID = 2**63 - 1


def _shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = [(text or "").encode("utf-8", "replace").lower().split() for text in texts]
    ends = np.cumsum([len(one) for one in words])
    if not len(ends) or not ends[-1]:
        return [np.empty(0, np.uint64) for _ in texts]
    joined = b" ".join(b" ".join(one) for one in words if one) + b" "
    hashes = hash_words(joined)[2]
    shingles, found = hash_windows(hashes, SHINGLE_WORDS), []
    for start, end in zip([0, *ends[:-1]], ends):
        if end - start >= SHINGLE_WORDS:
            found.append(np.unique(shingles[start:end - SHINGLE_WORDS + 1]))
        else:
            found.append(hash_windows(hashes[start:end], end - start)[:1] if end > start else hashes[:0])
    return found


def _set_id(shingles: np.ndarray) -> int:
    """A 63-bit digest of a set; 0 for the empty set."""
    spread = mix(shingles + np.uint64(len(shingles)))
    return int(mix(np.array([spread.sum()], np.uint64))[0] >> np.uint64(1)) if len(shingles) else 0


def _outline(shingles: np.ndarray) -> bytes:
    """One bit or more for each shingle of a set: whether an odd number of them falls on it.

    The size is the next power of two, so a longer outline can be folded to the length of a shorter one.
    """
    size = 1 << max(len(shingles).bit_length(), 6)
    places = (shingles & np.uint64(size - 1)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=size) & 1).astype(bool), bitorder="little").tobytes()


def _may_be_similar(a: bytes, b: bytes, shingles: int, percent: int) -> bool:
    """Whether sets with these outlines and so many shingles together can be similar enough.

    Each bit that differs stands for a shingle that only one of them has, so no similar pair is refused.
    """
    size, other = sorted((len(a), len(b)))
    long, short = (int.from_bytes(one, "little") for one in sorted((a, b), key=len, reverse=True))
    while other > size:
        other //= 2
        long = (long >> 8 * other) ^ (long & ((1 << 8 * other) - 1))
    return (long ^ short).bit_count() <= shingles - 2 * -(-shingles * percent // (100 + percent))


def _chunks(batches: Iterator[pa.RecordBatch], chunk_bytes: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Document ids with text keys, and shingle sets, a bounded amount of text at a time."""
    docs, texts, size = [], [], 0
    for batch in batches:
        for doc, key, text in zip(*(batch[name] for name in ("doc", "key", "text"))):
            docs.append((doc.as_py(), key.as_py()))
            texts.append(text.as_py())
            size += len(texts[-1] or "")
            if size >= chunk_bytes:
                yield docs, _shingle_sets(texts)
                docs, texts, size = [], [], 0
    if docs:
        yield docs, _shingle_sets(texts)


def _common_shingles(docs: DataFrame, chunk_bytes: int, most: int = 200_000) -> np.ndarray:
    """Shingles that many documents share, from the least common on.

    At most ``most``, the commonest. They only decide which shingles come last in the common
    order, so the bound costs speed, never a link.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = _chunks(batches, chunk_bytes)
        while some := list(islice(chunks, _COUNTED_CHUNKS)):
            distinct = list({_set_id(one): one for _, sets in some for one in sets}.values())
            shingles, counts = np.unique(np.concatenate(distinct), return_counts=True)
            common = counts >= max(2, len(distinct) // _COMMON)
            yield pa.record_batch([pa.array(shingles[common].view(np.int64)), pa.array(counts[common])],
                                  names=["shingle", "n"])

    totals = docs.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = totals.orderBy(F.desc("n"), "shingle").limit(most).toPandas()
    return rows["shingle"].to_numpy(np.int64)[::-1].view(np.uint64)


def _signatures(docs: DataFrame, common: np.ndarray, percent: int, chunk_bytes: int) -> DataFrame:
    """``doc, key, n, set_id, group_id, outline, prefix``; the prefix only on a group's first row in a task's chunk."""
    order = np.argsort(common)
    shared = docs.sparkSession.sparkContext.broadcast((common[order], order))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, ranks = shared.value
        for docs, sets in _chunks(batches, chunk_bytes):
            columns, seen = [[], [], [], [], []], set()
            for shingles in sets:
                n, prefix, group, outline = len(shingles), None, 0, None
                if n:
                    outline = _outline(shingles)
                    if len(known):
                        at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
                        late = known[at] == shingles
                        tail = shingles[late][np.argsort(ranks[at[late]])]
                        shingles = np.concatenate([shingles[~late], tail])
                    first = shingles[:n - -(-n * percent // 100) + 1]
                    group = _set_id(np.append(first, np.uint64(n)))
                    if group not in seen:
                        seen.add(group)
                        prefix = first.view(np.int64)
                for column, value in zip(columns, (n, _set_id(shingles), group, outline, prefix)):
                    column.append(value)
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
            ids = [pa.array(column, pa.int64()) for column in zip(*docs)]
            yield pa.record_batch([*ids, *map(pa.array, columns, kinds)],
                                  names=["doc", "key", "n", "set_id", "group_id", "outline", "prefix"])

    return docs.mapInArrow(sign, "doc long, key long, n long, set_id long, group_id long, outline binary, prefix array<long>")


def _sizes_fit(a: Column, b: Column, percent: int) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * percent


def _maybe_in(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc`` is in ``wanted``, and few others.

    Tests a broadcast bitmap of hashes, with at least 64 bits for each wanted document until it has reached its
    largest size; beyond that, more others pass.
    """
    words = 1 << min(wanted.count().bit_length(), _BITMAP_POWER)
    word = (F.xxhash64("doc").bitwiseAND(F.lit(words - 1))).alias("word")
    bit = F.expr("shiftleft(1L, int(shiftrightunsigned(xxhash64(doc), 58)))")
    bitmap = wanted.groupBy(word).agg(F.bit_or(bit).alias("bits"))
    return (docs.withColumn("word", word).join(F.broadcast(bitmap), "word")
            .where(F.col("bits").bitwiseAND(bit) != 0).drop("word", "bits"))


def _links(pairs: DataFrame, docs: DataFrame, signed: DataFrame, percent: int, chunk_bytes: int) -> DataFrame:
    """Those of the set pairs ``a, b`` that are similar enough.

    Outlines of a few bytes refuse nearly all others, so only texts with a likely copy are read again and moved.
    """
    @F.pandas_udf("boolean")
    def likely(a: pd.Series, b: pd.Series, shingles: pd.Series) -> pd.Series:
        return pd.Series([_may_be_similar(*one, percent) for one in zip(a, b, shingles.tolist())], dtype=bool)

    outlines = signed.where("n > 0").groupBy("set_id").agg(F.first("outline").alias("outline"), F.first("n").alias("n"))
    ends = [outlines.select(F.col("set_id").alias(side), F.struct("outline", "n").alias(f"{side}_end")) for side in "ab"]
    pairs = stored(pairs.join(ends[0], "a").join(ends[1], "b")
                   .where(likely("a_end.outline", "b_end.outline", F.col("a_end.n") + F.col("b_end.n")))
                   .select("a", "b"), "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    sources = signed.groupBy("set_id").agg(F.min("doc").alias("doc")).join(wanted, "set_id", "left_semi")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _chunks(batches, chunk_bytes):
            yield pa.record_batch([pa.array([_set_id(one) for one in sets], pa.int64()),
                                   pa.array([one.tobytes() for one in sets], pa.binary())], names=["set_id", "items"])

    sources = stored(sources.select("doc").distinct(), "compared-documents")
    sets = _maybe_in(docs, sources).join(sources, "doc").select("doc", "key", "text")
    sets = stored(sets.mapInArrow(read, "set_id long, items binary"), "shingle-sets").dropDuplicates(["set_id"])

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        def test(a: bytes, b: bytes) -> bool:
            both = len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True))
            return 100 * both >= percent * ((len(a) + len(b)) // 8 - both)

        return pd.Series([test(a, b) for a, b in zip(left, right)], dtype=bool)

    sides = [sets.select(F.col("set_id").alias(side), F.col("items").alias(f"{side}_items")) for side in "ab"]
    return stored(pairs.join(sides[0], "a").join(sides[1], "b")
                  .where(similar("a_items", "b_items")).select("a", "b"), "links")


def _neighbours(shared: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """First round: by shingle, each group with the one before it and with the least edited one of
    about its size; and each member with its group's."""
    leaders = members.groupBy("group_id").agg(F.min("set_id").alias("set_id"))
    before = F.when(_sizes_fit(F.col("n"), F.col("before.n"), percent), F.col("before.group_id"))
    pairs = (shared.select("group_id", "n", F.explode(F.array_distinct(F.array(before, "centre"))).alias("other"))
             .where("other != group_id").groupBy("group_id", "other")
             .agg(F.count("*").alias("times"), F.first("n").alias("n"))
             .where("times > 1 or n < 20"))
    other = leaders.select(F.col("group_id").alias("other"), F.col("set_id").alias("b"))
    between = pairs.join(leaders, "group_id").join(other, "other").select(F.col("set_id").alias("a"), "b")
    previous = F.lag("set_id").over(Window.partitionBy("group_id").orderBy("set_id"))
    inside = members.select(F.col("set_id").alias("a"), previous.alias("b")).where("b is not null")
    return between.union(inside).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _across(shared: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Second round: all pairs of sets in different classes that could be similar enough.

    For each shingle, what lies outside its largest class is paired with everything; pairs
    inside the largest class, the bulk of a hot shingle, are never formed.
    """
    def mixed(rows: DataFrame, key: str) -> DataFrame:
        """The rows of keys with more than one class, with each key's largest class."""
        sizes = rows.groupBy(key, "class").count().groupBy(key).agg(
            F.max_by("class", F.struct("count", "class")).alias("largest"), F.count("*").alias("classes"))
        return stored(rows.join(sizes.where("classes > 1").drop("classes"), key), "mixed-classes")

    def pairs(rows: DataFrame, key: str, could_link: str = "true") -> DataFrame:
        a, b = rows.where("class != largest").alias("a"), rows.alias("b")
        return (a.join(b, key).where("a.class != b.class and (b.class = b.largest or a.set_id < b.set_id)")
                .where(_sizes_fit(F.col("a.n"), F.col("b.n"), percent)).where(could_link)
                .select(F.least("a.set_id", "b.set_id").alias("a"), F.greatest("a.set_id", "b.set_id").alias("b")))

    # Similar sets have this many shingles in common. Up to the first of them, neither set can
    # have passed more than it can spare; and what they share beyond the listed first shingles is
    # at most the rest of one of them.
    common = f"ceil((a.n + b.n) * {percent} / {100 + percent})"
    rest = f"(ceil(greatest(a.n, b.n) * {percent} / 100) - 1)"
    # Bitmaps of their first shingles bound how many of these they share: each differing bit
    # stands for at least one that only one of the sets has.
    differing = "(" + " + ".join(f"bit_count(a.bits{i} ^ b.bits{i})" for i in range(4)) + ")"
    # A pair counts at the first shingle that both sets list. Of the shingles before this one, the
    # least hashes by several seeds mostly agree if both sets have listed another shared one.
    repeated = " or ".join(f"coalesce(a.least{seed} = b.least{seed}, false)" for seed in range(_SEEDS))
    could_link = (f"a.at <= a.n - {common} and b.at <= b.n - {common} and not ({repeated})"
                  f" and (a.size + b.size - {differing}) / 2 >= {common} - {rest}")
    listed = Window.partitionBy("set_id")
    earlier = listed.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    rows = mixed(shared.select("shingle", "group_id", "at").join(members, "group_id"), "shingle").withColumns(
        {"size": F.count("*").over(listed)}
        | {f"bits{i}": F.bit_or(F.expr(f"if(shingle & 3 = {i}, shiftleft(1L, int(shiftright(shingle, 2) & 63)), 0L)"))
           .over(listed) for i in range(4)}
        | {f"least{seed}": F.min(F.xxhash64("shingle", F.lit(seed))).over(earlier) for seed in range(_SEEDS)})
    return pairs(rows, "shingle", could_link).union(pairs(mixed(members, "group_id"), "group_id")).distinct()


def near_copy_classes(docs: DataFrame, percent: int = 80, chunk_bytes: int = _CHUNK_BYTES) -> DataFrame:
    """The class of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id, n_shingles, component_id, text_crc32, stays``.

    Documents link when their sets of lower-cased (A to Z) 5-word shingles have a Jaccard
    similarity of at least ``percent`` hundredths; ``component_id`` is the least ``doc_id`` that a
    document reaches by links. A document of fewer words has one shingle, all of it. One without
    words or text has none and links with nothing. A null ``doc_id`` counts as larger than any
    other; a class of such rows alone has a null ``component_id``. Rows may repeat. ``stays`` marks
    one document of each class, that with the least ``doc_id`` (then checksum of the text).

    Tasks read about ``chunk_bytes`` of text at a time; the classes don't depend on it.

    Sets are told apart by 63-bit digests and shingles by 64-bit hashes.
    """
    docs = docs.select(*_document_key(), "text")
    signed = stored(_signatures(docs, _common_shingles(docs, chunk_bytes), percent, chunk_bytes), "signatures")
    members = stored(signed.where("n > 0").select("group_id", "set_id", "n").distinct(), "members")

    by_shingle = Window.partitionBy("shingle").orderBy(
        F.xxhash64("group_id", F.pmod("shingle", F.lit(_ORDERS))), "group_id")
    # Edits bring rare shingles, which come first; so the group that has a shared one earliest has
    # the fewest edits. Sizes of one step are similar enough to link.
    step = F.floor(F.log("n") / max(math.log(100 / percent), 0.01))
    by_edits = Window.partitionBy("shingle", step).orderBy("at", "group_id")
    shared = (signed.where("prefix is not null").select(F.posexplode("prefix").alias("at", "shingle"), "group_id", "n")
              .repartition("shingle").dropDuplicates(["shingle", "group_id"])
              .withColumns({"before": F.lag(F.struct("group_id", "n")).over(by_shingle),
                            "after": F.lead("group_id").over(by_shingle),
                            "centre": F.first("group_id").over(by_edits)})
              .where("before is not null or after is not null").drop("after"))
    shared = stored(shared, "shared-shingles")

    classes = components(_links(_neighbours(shared, members, percent), docs, signed, percent, chunk_bytes))
    classed = stored(members.join(classes.withColumnRenamed("node", "set_id"), "set_id", "left")
                     .select("group_id", "set_id", "n", F.coalesce("component", "set_id").alias("class")), "classes")
    late = _links(_across(shared, classed, percent), docs, signed, percent, chunk_bytes)
    ends = [classed.select(F.col("set_id").alias(side), F.col("class").alias(f"{side}_class")) for side in "ab"]
    joined = components(late.join(ends[0], "a").join(ends[1], "b")
                        .select(F.col("a_class").alias("a"), F.col("b_class").alias("b")))
    final = (classed.join(joined.withColumnRenamed("node", "class"), "class", "left")
             .select("set_id", F.coalesce("component", "class").alias("class")))

    first = signed.where("n > 0").groupBy("set_id").agg(F.min(F.struct("doc", "key")).alias("first"))
    first = first.join(final, "set_id")
    least = stored(first.join(first.groupBy("class").agg(F.min("first").alias("least")), "class")
                   .select("set_id", "least"), "class-ids")
    id_of = lambda column: F.when(column != _NO_ID, column)
    own = F.struct("doc", "key")
    return signed.join(least, "set_id", "left").withColumn("least", F.coalesce("least", own)).select(
        id_of(F.col("doc")).alias("doc_id"), F.col("n").alias("n_shingles"),
        id_of(F.col("least.doc")).alias("component_id"), F.col("key").alias("text_crc32"),
        (F.col("least") == own).alias("stays"))


def _document_key() -> list[Column]:
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc"),
            F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("key")]


def keep_one_of_each(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that stay by :func:`near_copy_classes`, with all their columns.

    Of rows that repeat both id and text, one is taken.
    """
    id_key, text_key = (column.alias(f"_near_{i}") for i, column in enumerate(_document_key()))
    winners = near_copy_classes(docs, percent).where("stays").select(
        F.coalesce("doc_id", F.lit(_NO_ID)).alias("_near_0"), F.col("text_crc32").alias("_near_1"))
    return (docs.select("*", id_key, text_key).join(winners, ["_near_0", "_near_1"], "left_semi")
            .dropDuplicates(["_near_0", "_near_1"]).drop("_near_0", "_near_1"))
