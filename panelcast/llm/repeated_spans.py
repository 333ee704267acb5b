"""Remove byte strings that an earlier document already contains, by suffix sorting.

Every string of 50 bytes that also starts in a document with a smaller id is
removed. Sorting all suffixes of a corpus would sort mostly text that occurs
once, so that text is set aside first, without missing a repeat:

1. Every 50-byte window is represented by one of its 28-byte substrings, the one
   with the least hash. Equal windows have equal anchors, so a window whose
   anchor occurs nowhere else cannot be repeated.
2. The remaining windows form regions. Equal regions become one, with the
   smallest id of a document holding it; later documents lose the whole region.
3. Parts of different regions can still be equal. Windows whose anchors occur in
   several regions are grouped by anchor, and a difference-cover suffix sort
   finds, for each, the smallest id of all regions that contain it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.fingerprints import repeated_fingerprints, short
from panelcast.llm.suffix_names import LENGTH, PADDING, least_among_equals
from panelcast.llm.tables import read_table, slices, stored

GRAM = 28
GRAMS = LENGTH - GRAM + 1
# Texts are searched in pieces whose arrays stay in the processor's cache; positions must fit into 24 bits.
PIECE = 1 << 16
CONTEXTS_PER_BUCKET = 200_000
# Documents without an id come after all others.
NO_ID = (1 << 63) - 1


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def anchors(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same anchor: first window, last window and the anchor's 64-bit hash."""
    if len(content) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    first, last, hashes = [], [], []
    for begin in range(0, len(content) - LENGTH + 1, PIECE):
        piece = content[begin:begin + PIECE + LENGTH - 1]
        words = np.ndarray((len(piece) - 7,), "<u8", piece, 0, (1,))
        n = len(piece) - GRAM + 1
        grams = _mixed(words[:n] * np.uint64(0xD6E8FEB86659FD93) + words[8:8 + n])
        grams = _mixed(grams + words[16:16 + n] * np.uint64(0xA0761D6478BD642F) + words[20:20 + n])
        least = (grams & ~np.uint64(0xFFFFFF)) | np.arange(n, dtype=np.uint64)
        for step in (1, 2, 4, 8):
            least = np.minimum(least[:-step], least[step:])
        least = np.minimum(least[:len(piece) - LENGTH + 1], least[GRAMS - 16:])
        starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        first.append(begin + starts)
        last.append(begin + np.concatenate([starts[1:], [len(least)]]) - 1)
        hashes.append(_mixed(grams[(least[starts] & np.uint64(0xFFFFFF)).astype(np.int64)]))
    return np.concatenate(first), np.concatenate(last), np.concatenate(hashes)


def anchors_of_all(contents: list[bytes]) -> tuple[np.ndarray, ...]:
    """The same for several texts: number of the text, first window, last window and hash of every run.

    The texts are searched as one, without the windows that reach from one into the next.
    """
    ends = np.cumsum([len(c) for c in contents], dtype=np.int64)
    first, last, hashes = anchors(b"".join(contents))
    owner = np.searchsorted(ends, last, side="right")
    starts = np.concatenate([[0], ends[:-1]])[owner]
    first, last = np.maximum(first, starts), np.minimum(last, ends[owner] - LENGTH)
    inside = first <= last
    return owner[inside], (first - starts)[inside], (last - starts)[inside], hashes[inside]


def _anchor_prints(contents: list[str | bytes]) -> Iterator[tuple[np.ndarray, None]]:
    owner, _, _, hashes = anchors_of_all([c.encode() if isinstance(c, str) else c for c in contents])
    order = np.argsort(hashes)
    order = order[np.argsort(owner[order].astype(np.uint16), kind="stable")]
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(order), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    bounds = np.searchsorted(owner[new], np.arange(len(contents) + 1))
    hashes = hashes[new]
    return ((hashes[a:b], None) for a, b in zip(bounds, bounds[1:]))


def _with_repeated_anchors(rows: DataFrame, chars: int) -> DataFrame:
    """Those of ``rows`` (id, content, ...) that share anchors with others, and these anchors' fingerprints."""
    found = (repeated_fingerprints(rows, chars, lambda: _anchor_prints)
             .groupBy("row_key").agg(F.max("id").alias("found_id"), F.collect_list("prints").alias("prints"))
             .groupBy("found_id").agg(F.flatten(F.collect_list("prints")).alias("prints"))
             .withColumn("prints", F.expr("filter(prints, p -> length(p) > 0)")).filter(F.size("prints") > 0))
    return rows.join(found, F.col("id") == F.col("found_id")).drop("found_id")


def _shared_runs(contents: list[bytes], prints: list[list[bytes]]) -> tuple[np.ndarray, ...]:
    """Those runs of ``anchors_of_all`` whose anchors are among the ``prints`` of their text."""
    owner, first, last, hashes = anchors_of_all(contents)
    known = [b"".join(p) for p in prints]
    holder = np.repeat(np.arange(len(known), dtype=np.uint64), [len(k) // 4 for k in known])
    known = np.sort(holder << np.uint64(32) | np.frombuffer(b"".join(known), "<u4"))
    wanted = owner.astype(np.uint64) << np.uint64(32) | short(hashes)
    order = np.argsort(wanted)
    shared = np.zeros(len(wanted), bool)
    if len(known):
        places = np.searchsorted(known, wanted[order])
        shared[order] = known[np.minimum(places, len(known) - 1)] == wanted[order]
    return owner[shared], first[shared], last[shared], hashes[shared]


def _regions(texts: DataFrame, chars: int) -> DataFrame:
    """Stretches of texts whose windows may be repeated: id, doc_key, start, region and its digest."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [text.encode() for text in batch.column("content").to_pylist()]
            owner, first, last, _ = _shared_runs(texts, batch.column("prints").to_pylist())
            new = np.ones(len(owner), bool)
            new[1:] = (owner[1:] != owner[:-1]) | (first[1:] > last[:-1] + 1)
            low, high = first[new], last[np.concatenate([new[1:], new[:1]])] + LENGTH
            owner = owner[new]
            regions = [texts[n][a:b] for n, a, b in zip(owner.tolist(), low.tolist(), high.tolist())]
            digests = [blake2b(region, digest_size=16).hexdigest() for region in regions]
            name, key = (batch.column(c).take(pa.array(owner)) for c in ("id", "doc_key"))
            yield pa.RecordBatch.from_arrays(
                [name, key, pa.array(low), pa.array(regions, pa.binary()), pa.array(digests, pa.string())],
                ["id", "doc_key", "start", "region", "digest"])

    return (_with_repeated_anchors(texts, chars).select("id", "doc_key", "content", "prints")
            .mapInArrow(cut, "id string, doc_key long, start long, region binary, digest string"))


def _contexts(regions: DataFrame) -> DataFrame:
    """Stretches of regions around anchors that several regions have: digest, at, anchor, context, holder."""
    rows = regions.select(F.col("digest").alias("id"), F.col("region").alias("content"), "holder")
    chars = rows.agg(F.sum(F.length("content"))).first()[0] or 0

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("content").to_pylist()
            owner, first, last, anchor = _shared_runs(texts, batch.column("prints").to_pylist())
            contexts = [texts[n][a:b] for n, a, b in zip(owner.tolist(), first.tolist(), (last + LENGTH).tolist())]
            digests = pa.array([bytes.fromhex(name) for name in batch.column("id").to_pylist()], pa.binary())
            rows = pa.array(owner)
            yield pa.RecordBatch.from_arrays(
                [digests.take(rows), pa.array(first), pa.array(contexts, pa.binary()), pa.array(anchor.view(np.int64)),
                 batch.column("holder").take(rows)], ["digest", "at", "context", "anchor", "holder"])

    return (_with_repeated_anchors(rows, chars).select("id", "content", "holder", "prints")
            .mapInArrow(cut, "digest binary, at long, context binary, anchor long, holder long"))


def _sort_suffixes(table: pa.Table) -> pa.Table:
    """For the windows of distinct contexts, runs that a holder older than some holder of the context has, too."""
    texts, holder, latest = table.column("context").to_pylist(), *(table.column(c).to_numpy() for c in ("holder", "latest"))
    sizes = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(texts) + bytes(PADDING), np.uint8)
    windows = sizes - LENGTH + 1
    owner = np.repeat(np.arange(len(texts)), windows)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    oldest = least_among_equals(data, (np.cumsum(sizes) - sizes)[owner] + place, holder[owner])
    new = np.concatenate([[True], (owner[1:] != owner[:-1]) | (oldest[1:] != oldest[:-1])])
    starts = np.flatnonzero(new)
    ends = np.concatenate([starts[1:], [len(owner)]]) - 1
    useful = oldest[starts] < latest[owner[starts]]
    starts, ends = starts[useful], ends[useful]
    return pa.table({"sorted": table.column("key").combine_chunks().take(pa.array(owner[starts])),
                     "low": place[starts], "high": place[ends] + LENGTH, "oldest": oldest[starts]})


def find_repeated_spans(texts: DataFrame) -> DataFrame:
    """Stretches to remove: id and spans, a list of (low, high) byte positions that may overlap.

    ``texts`` has id (string, one for each distinct row), doc_key (long, the order of
    documents) and content.
    """
    chars = texts.agg(F.sum(F.length("content"))).first()[0] or 0
    found = stored(_regions(texts, chars), "spans-regions", "zstd")
    regions = stored(found.groupBy("digest", "region").agg(F.min("doc_key").alias("holder")), "spans-distinct", "zstd")
    contexts = stored(_contexts(regions), "spans-contexts", "zstd")
    buckets = max(8 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                  1 + contexts.count() // CONTEXTS_PER_BUCKET)
    key = F.unhex(F.md5("context"))
    # Equal contexts become one after the shuffle by anchor, which the sort then uses as well.
    suffixes = (contexts.select(F.pmod("anchor", F.lit(buckets)).alias("bucket"), "context", "holder")
                .repartition("bucket").groupBy("bucket", "context")
                .agg(F.min("holder").alias("holder"), F.max("holder").alias("latest")).withColumn("key", key)
                .groupBy("bucket").applyInArrow(_sort_suffixes, "sorted binary, low long, high long, oldest long"))
    # Each step is stored, so that its shuffle files are gone before the next one writes its own.
    suffixes = stored(suffixes, "spans-suffixes", "zstd")
    older = (contexts.select("digest", "at", "holder", key.alias("key")).join(suffixes, F.col("key") == F.col("sorted")).filter("oldest < holder")
             .select(F.lower(F.hex("digest")).alias("within"), (F.col("at") + F.col("low")).alias("low"),
                     (F.col("at") + F.col("high")).alias("high")))
    older = stored(older.groupBy("within").agg(F.collect_set(F.struct("low", "high")).alias("older")), "spans-older", "zstd")
    places = found.select("id", "doc_key", "start", F.length("region").alias("size"), "digest").join(
        regions.select(F.col("digest").alias("region_digest"), "holder"), F.col("digest") == F.col("region_digest"))
    whole = places.filter("doc_key > holder").select("id", F.col("start").alias("low"),
                                                     (F.col("start") + F.col("size")).alias("high"))
    parts = places.filter("doc_key = holder").join(older, F.col("digest") == F.col("within")).select(
        "id", "start", F.explode("older").alias("span")).select(
        "id", (F.col("start") + F.col("span.low")).alias("low"), (F.col("start") + F.col("span.high")).alias("high"))
    spans = whole.unionByName(parts).groupBy("id").agg(F.collect_set(F.struct("low", "high")).alias("spans"))
    return stored(spans, "spans-found", "zstd")


def remove_repeated_spans(docs: DataFrame) -> DataFrame:
    """Texts without the strings of 50 bytes that also start in a document with a smaller ``doc_id``.

    One row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans (runs of
    removed bytes) and kept, the remaining bytes. Repeats are judged on the texts
    as given and never cross documents. Missing texts are empty. Rows that share
    an id never remove each other's text, and rows without an id come last.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(key.alias("doc_key"), text.alias("content")).withColumn(
        "id", F.concat_ws("-", "doc_key", F.hex(F.xxhash64("content"))))
    spans = find_repeated_spans(texts)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text, spans in zip(*(batch.column(c).to_pylist() for c in ("doc_key", "content", "spans"))):
                data, kept, at, runs = text.encode(), [], 0, 0
                for low, high in sorted((s["low"], s["high"]) for s in spans or ()):
                    if low > at or not runs:
                        kept.append(data[at:low])
                        runs += 1
                    at = max(at, high)
                kept.append(data[at:])
                kept = b"".join(kept)
                rows.append((None if key == NO_ID else key, len(data), len(data) - len(kept), runs, kept))
            kinds = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 5, kinds)],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (texts.join(spans.withColumnRenamed("id", "cut_id"), F.col("id") == F.col("cut_id"), "left")
            .select("doc_key", "content", "spans")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how much of it earlier documents contain, and a checksum of the rest."""
    cleaned = remove_repeated_spans(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
