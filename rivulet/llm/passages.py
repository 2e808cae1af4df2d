"""Removal of passages that repeat across or inside documents, by super-k-mer partitioning.

A window is a fixed number of consecutive words. Consecutive windows whose minimiser (the least
hashed word triple inside) leads to the same bucket travel as one packed string. Equal windows have
equal minimisers, so each bucket can settle alone which windows have occurred before: it sorts
them and compares the text of equals.

Repeats are first settled among the documents of a task, and only windows still unseen go to their
bucket. A passage copied into a third of all documents reaches it once for each few megabytes of text.

A common phrase amid different words can be the minimiser of a large part of all windows. Windows are
therefore counted by bucket first, and those of overfull buckets are dealt out by a hash of the whole
window instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import stored
from rivulet.llm.words import hash_windows, hash_words, sliding_minimum

_MINIMISER_WORDS = 3
#: Text that a task settles at once before it sends windows on.
_CHUNK_BYTES = 3 << 20
#: Text for each bucket, and packed runs that are settled at once within one.
_BUCKET_BYTES = 3 << 20
_PACKED_BYTES = 5 << 20
#: Times the mean number of windows from which a bucket is overfull.
_OVERFULL = 4


def _buckets(words: np.ndarray, window: int, buckets: int) -> np.ndarray:
    """The bucket of each window's minimiser."""
    least = sliding_minimum(hash_windows(words, _MINIMISER_WORDS), window - _MINIMISER_WORDS + 1)
    return (least % np.uint64(buckets)).astype(np.int64)


@dataclass
class Runs:
    """Stretches of documents: id, a second key, number of the first word, and the words."""

    doc: np.ndarray
    key: np.ndarray
    first: np.ndarray
    text: list[bytes]

    def pack(self) -> bytes:
        heads = np.concatenate([self.doc, self.key, self.first]).astype(np.int64)
        body = heads.tobytes() + b"\n".join(self.text)
        return len(self.text).to_bytes(4, "little") + zstandard.ZstdCompressor(level=3).compress(body)

    @classmethod
    def unpack(cls, packed: list[bytes]) -> Runs:
        heads, text = [], []
        for one in packed:
            size, body = int.from_bytes(one[:4], "little"), zstandard.ZstdDecompressor().decompress(one[4:])
            heads.append(np.frombuffer(body, np.int64, 3 * size).reshape(3, size))
            text += body[24 * size:].split(b"\n")
        return cls(*np.concatenate(heads, axis=1), text)

    def settle(self, window: int, buckets: int,
               overfull: frozenset[int] = frozenset()) -> tuple[list[tuple[int, Runs]], pd.DataFrame]:
        """Tell repeated windows from first ones.

        Returns the first ones as runs by bucket (those of ``overfull`` ones dealt out anew), and the
        repeats as rows ``doc, key, spans``: pairs of first word and number of consecutive windows.
        """
        order = np.lexsort((self.first, self.key, self.doc))
        doc, key, first, text = self.doc[order], self.key[order], self.first[order], [self.text[i] for i in order]
        raw = b" ".join(text) + b" "
        run = np.repeat(np.arange(len(text)), [one.count(b" ") + 1 for one in text])
        place = np.arange(len(run)) - np.searchsorted(run, np.arange(len(text)))[run] + first[run]
        for seed in count():
            starts, ends, words = hash_words(raw, seed)
            whole = np.flatnonzero(run[:len(run) - window + 1] == run[window - 1:])
            hashes = hash_windows(words, window)[whole]
            if not seed:  # all tasks have to send equal windows to one bucket
                bucket = _buckets(words, window, buckets)[whole]
                anew = np.isin(bucket, list(overfull))
                bucket[anew] = (hashes[anew] % np.uint64(buckets)).astype(np.int64)
            by_hash = np.argsort(hashes, kind="stable")
            new = np.concatenate([[True], hashes[by_hash[1:]] != hashes[by_hash[:-1]]]) if len(whole) else whole > 0
            earliest = np.empty(len(whole), np.int64)
            earliest[by_hash] = by_hash[np.flatnonzero(new)][np.cumsum(new) - 1] if len(whole) else 0
            earliest = whole[earliest] if len(whole) else earliest
            if self._agree(raw, starts, ends, whole, earliest, window):
                break  # else two different windows share a hash: hash anew
        same = (doc[run[whole]] == doc[run[earliest]]) & (key[run[whole]] == key[run[earliest]])
        repeated = (earliest != whole) & ~(same & (place[whole] == place[earliest]))

        def stretches(label: np.ndarray) -> Iterator[tuple[int, int]]:
            """First and last window of each run of neighbours with one label."""
            breaks = (np.diff(whole) != 1) | (np.diff(run[whole]) != 0) | (np.diff(label) != 0)
            cuts = np.concatenate([[0], np.flatnonzero(breaks) + 1, [len(whole)]])
            return cuts[:-1], cuts[1:] - 1

        if not len(whole):
            return [], pd.DataFrame({"doc": [], "key": [], "spans": []})
        bucket = np.where(repeated, -1, bucket)
        left, right = stretches(bucket)
        label, at = bucket[left], whole[left]
        owner, begins, sizes = run[at], place[at], right - left + 1

        gone = np.flatnonzero(label < 0)
        spans, owners = np.stack([begins[gone], sizes[gone]], axis=1).astype(np.int32).tobytes(), owner[gone]
        first_of = np.flatnonzero(np.diff(owners, prepend=-1))
        cuts = [*(8 * first_of).tolist(), len(spans)]
        found = pd.DataFrame({"doc": doc[owners[first_of]], "key": key[owners[first_of]],
                              "spans": [spans[a:b] for a, b in zip(cuts, cuts[1:])]})
        kept = np.flatnonzero(label >= 0)
        kept = kept[np.argsort(label[kept], kind="stable")]
        lo, hi = starts[at[kept]], ends[whole[right[kept]] + window - 1]
        texts = [raw[a:b] for a, b in zip(lo.tolist(), hi.tolist())]
        cuts = np.flatnonzero(np.concatenate([[True], np.diff(label[kept]) != 0, [True]])) if len(kept) else [0]
        runs = [(int(label[kept[a]]), Runs(doc[owner[kept[a:b]]], key[owner[kept[a:b]]], begins[kept[a:b]], texts[a:b]))
                for a, b in zip(cuts[:-1], cuts[1:])]
        return runs, found

    @staticmethod
    def _agree(raw: bytes, starts, ends, whole, earliest, window: int) -> bool:
        """Whether windows that share a hash are the same text, compared in stretches."""
        other = np.flatnonzero(earliest != whole)
        if not len(other):
            return True
        a, b = whole[other], earliest[other]
        cuts = np.concatenate([[0], np.flatnonzero((np.diff(a) != 1) | (np.diff(b) != 1)) + 1, [len(a)]])
        left, right = cuts[:-1], cuts[1:] - 1
        spans = (starts[a[left]], ends[a[right] + window - 1], starts[b[left]], ends[b[right] + window - 1])
        return all(raw[i:j] == raw[k:m] for i, j, k, m in zip(*(span.tolist() for span in spans)))


def _rows(bucket: int, runs: Runs | None, spans: pd.DataFrame | None) -> pa.RecordBatch:
    """One row with runs for their bucket, or a row for each document with settled spans."""
    if runs is not None:
        columns = [[bucket], [None], [None], [None], [runs.pack()]]
    else:
        columns = [np.zeros(len(spans), np.int64) if bucket < 0 else (spans["doc"] % bucket).to_numpy(np.int64),
                   spans["doc"].to_numpy(np.int64), spans["key"].to_numpy(np.int64), spans["spans"].tolist(),
                   [None] * len(spans)]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                           names=["bucket", "doc", "key", "spans", "runs"])


def _chunks(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """Ids, second keys and texts, words joined by one space, of documents that hold a window."""
    docs, keys, texts, size = [], [], [], 0
    for batch in batches:
        for doc, key, text in zip(*(column.to_pylist() for column in batch.columns)):
            words = text.encode("utf-8", "replace").split()
            if len(words) < window:
                continue
            docs.append(doc)
            keys.append(key)
            texts.append(b" ".join(words))
            size += len(texts[-1])
            if size >= _CHUNK_BYTES:
                yield docs, keys, texts
                docs, keys, texts, size = [], [], [], 0
    if texts:
        yield docs, keys, texts


def _overfull_buckets(docs: DataFrame, window: int, buckets: int) -> frozenset[int]:
    """Buckets whose minimisers draw several times the mean number of windows."""
    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = np.zeros(buckets, np.int64)
        for _, _, texts in _chunks(batches, window):
            # Windows across two documents count too: they are few, and no result depends on the counts.
            _, _, words = hash_words(b" ".join(texts) + b" ")
            windows += np.bincount(_buckets(words, window, buckets), minlength=buckets)
        some = np.flatnonzero(windows)
        yield pa.record_batch([pa.array(some), pa.array(windows[some])], names=["bucket", "windows"])

    counted = stored(docs.select("doc", "key", "text").mapInArrow(count_windows, "bucket long, windows long")
                     .groupBy("bucket").agg(F.sum("windows").alias("windows")), "window-counts")
    total = counted.agg(F.sum("windows")).first()[0] or 0
    return frozenset(row.bucket for row in counted.where(F.col("windows") > _OVERFULL * total / buckets).collect())


def _sent_windows(docs: DataFrame, window: int) -> DataFrame:
    """Packed runs of windows by bucket, and the spans that were settled before."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(total // _BUCKET_BYTES) + 1
    overfull = _overfull_buckets(docs, window, buckets) if buckets > _OVERFULL else frozenset()

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs, keys, texts in _chunks(batches, window):
            runs = Runs(np.array(docs, np.int64), np.array(keys, np.int64), np.zeros(len(docs), np.int64), texts)
            sent, spans = runs.settle(window, buckets, overfull)
            for bucket, part in sent:
                yield _rows(bucket, part, None)
            if len(spans):
                yield _rows(buckets, None, spans)

    return docs.select("doc", "key", "text").mapInArrow(
        scatter, "bucket long, doc long, key long, spans binary, runs binary")


def _repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """``doc, key, spans`` of windows that occur earlier; several rows a document."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            decided = batch.filter(pa.compute.is_valid(batch["spans"]))
            if len(decided):
                yield decided.select(["doc", "key", "spans"])
            for packed in batch["runs"].drop_null().to_pylist():
                waiting.append(packed)
                size += len(packed)
                if size >= _PACKED_BYTES:
                    runs, spans = Runs.unpack(waiting).settle(window, 1)
                    if len(spans):
                        yield _rows(-1, None, spans).select(["doc", "key", "spans"])
                    waiting = [part.pack() for _, part in runs]
                    size = sum(map(len, waiting)) // 2  # what is left is distinct: settle less often
        if waiting:
            _, spans = Runs.unpack(waiting).settle(window, 1)
            if len(spans):
                yield _rows(-1, None, spans).select(["doc", "key", "spans"])

    return _sent_windows(docs, window).groupBy("bucket").applyInArrow(gather, "doc long, key long, spans binary")


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without the words of windows that occurred before.

    Adds ``n_words``, ``n_removed`` and ``kept_text`` (the other words, joined by one space), and
    replaces columns of these names. Words are runs of anything but ASCII white space, compared as
    they are. A window has occurred before if the same words start earlier in the document or
    anywhere in one with a smaller ``doc_id``. All windows are judged on the texts as given.

    A null text has no words; texts shorter than a window lose nothing. A null ``doc_id`` comes
    after all others. Documents that share an id are ordered by a checksum of the text; rows that
    repeat both id and text count as one document and all get its result.
    """
    keyed = docs.withColumns({
        "_doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)),
        "_key": F.crc32(F.coalesce("text", F.lit("")).cast("binary"))})
    named = keyed.where("text is not null").select(F.col("_doc").alias("doc"), F.col("_key").alias("key"), "text")
    spans = stored(_repeated_spans(named, window), "repeated-spans")
    by_doc = spans.groupBy(F.col("doc").alias("_doc"), F.col("key").alias("_key")).agg(
        F.collect_list("spans").alias("_spans"))

    @F.pandas_udf("n_words long, n_removed long, kept_text string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        found = []
        for text, parts in zip(texts, spans):
            words = (text or "").encode("utf-8", "replace").split()
            total = len(words)
            if parts is not None and len(parts):
                marks = np.zeros(total + 1, np.int64)
                for first, size in np.frombuffer(b"".join(parts), np.int32).reshape(-1, 2).tolist():
                    marks[first] += 1
                    marks[first + size + window - 1] -= 1
                words = [words[i] for i in np.flatnonzero(np.cumsum(marks[:-1]) == 0).tolist()]
            found.append((total, total - len(words), b" ".join(words).decode()))
        return pd.DataFrame(found, columns=["n_words", "n_removed", "kept_text"])

    cuts = keyed.join(by_doc, ["_doc", "_key"], "left").withColumn("_cut", cut("text", "_spans"))
    return cuts.withColumns({name: F.col(f"_cut.{name}") for name in ("n_words", "n_removed", "kept_text")}).drop(
        "_doc", "_key", "_spans", "_cut")
