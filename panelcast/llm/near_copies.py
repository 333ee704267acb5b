"""Link documents that share most of their word shingles, through a token-group matrix.

The result is exact, and most documents leave the work early:

1. A document can only be linked if most of its shingles also occur elsewhere.
   One shuffle of 32-bit fingerprints counts, for every document, how many do.
2. The few remaining documents are reduced to distinct shingle sets. Each rare
   shingle has a leader, a set holding it; each set is compared with two of its
   leaders, and sets linked to a common leader form a group.
3. The matrix of groups and shingles holds the union of each group's shingles.
   Where a set shares a rare shingle with another group, its overlap with that
   group's union bounds its overlap with every member. Only groups that pass this
   bound are opened. A parity sketch of each set then bounds how many shingles
   two sets differ in, and only pairs that pass this too are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from hashlib import blake2b
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.bit_table import keep_members
from panelcast.llm.fingerprints import repeated_fingerprints
from panelcast.llm.graph import connected_components
from panelcast.llm.tables import id_and_text, read_table, stored

# Bits of a parity sketch, kept as 64-bit integers.
SKETCH_BITS = 1024


class Shingler(dict):
    """64-bit hashes of word sequences; the hashes of frequent words are kept."""

    def __init__(self, words: int, limit: int = 200_000):
        super().__init__()
        self.words, self.limit = words, limit
        seeds = np.frombuffer(b"".join(blake2b(bytes([n]), digest_size=8).digest() for n in range(words)), "<u8")
        self.factors = seeds | np.uint64(1)

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return value

    def shingles(self, text: str) -> np.ndarray:
        """Sorted distinct hashes of all runs of ``words`` words, or of the whole text if it has fewer."""
        words = text.encode().lower().split()
        if not words:
            return np.zeros(0, np.uint64)
        if len(words) < self.words:
            whole = blake2b(b" ".join(words), digest_size=8, salt=b"short").digest()
            return np.frombuffer(whole, "<u8").copy()
        hashes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        n = len(words) - self.words + 1
        mixed = hashes[:n] * self.factors[0]
        for place in range(1, self.words):
            mixed ^= mixed >> np.uint64(29)
            mixed = mixed * self.factors[place] + hashes[place:place + n]
        mixed ^= mixed >> np.uint64(32)
        mixed *= self.factors[0]
        mixed ^= mixed >> np.uint64(29)
        return np.unique(mixed)


def needed(n: Column, percent: int) -> Column:
    """The fewest common shingles that can link a set of ``n`` shingles."""
    return F.ceil(n * percent / F.lit(100))


def shingle_counts(docs: DataFrame, words: int) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, the set's digest, and how many of its shingles surely are ``lone``.

    Only half of all shingles are counted, the same half in every document: a
    document far from all others shows that just as well.
    """
    rows = docs.select(F.col("doc_id").cast("string").alias("id"), F.col("text").alias("content"))
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0

    def maker():
        shingler = Shingler(words)

        def half(texts: list[str]) -> Iterator[tuple[np.ndarray, str]]:
            for text in texts:
                shingles = shingler.shingles(text)
                digest = blake2b(shingles.tobytes(), digest_size=16).hexdigest()
                yield shingles[(shingles >> np.uint64(31)) & np.uint64(1) == 0], f"{digest} {len(shingles)}"

        return half

    found = repeated_fingerprints(rows, chars, maker)
    return (found.withColumn("lone", F.col("sent") - F.length("prints") / 4)
            .groupBy("row_key").agg(F.max("id").cast("long").alias("doc_id"), F.max("note").alias("note"),
                                    F.sum("lone").cast("long").alias("lone"))
            .select("doc_id", F.substring_index("note", " ", 1).alias("digest"), "lone",
                    F.substring_index("note", " ", -1).cast("long").alias("n_shingles")))


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """For each of ``SKETCH_BITS`` places, whether an odd number of ``shingles`` falls there.

    A shingle that only one of two sets has flips one place, so the sets differ
    in at least as many shingles as their sketches differ in places.
    """
    counts = np.bincount((shingles % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits(counts % 2 == 1).view(np.int64)


def may_link(percent: int) -> Column:
    """Whether the sketches of a guest and a member leave room for a link."""
    apart = reduce(add, (F.bit_count(F.col("guest_sketch")[n].bitwiseXOR(F.col("sketch")[n]))
                         for n in range(SKETCH_BITS // 64)))
    both = F.col("guest_n") + F.col("n")
    return (both - apart) * (100 + percent) >= both * 2 * percent


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """The shingles of each row of ``docs`` (set_id, text): set_id, n, the shingles and their sketch."""

    def collect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in batches:
            sets = [shingler.shingles(text) for text in batch.column("text").to_pylist()]
            offsets = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            values = np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)
            sketches = pa.array([parity_sketch(s) for s in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("set_id"), pa.array(np.diff(offsets).astype(np.int64)),
                 pa.ListArray.from_arrays(offsets, values), sketches], ["set_id", "n", "shingles", "sketch"])

    return docs.select("set_id", "text").mapInArrow(
        collect, "set_id long, n long, shingles array<long>, sketch array<long>")


def rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each set, of which any two linked sets share one: set_id, n, shingle, place.

    A set of n shingles can miss n - needed(n) of them in a linked set, so one
    more than that, in an order common to all sets, must contain a shared one.
    Shingles found in one set only come first in that order and are left out;
    ``place`` counts all shingles of the set before this one.
    """
    rows = sets.select("set_id", F.explode("shingles").alias("shingle"))
    common = rows.groupBy(F.col("shingle").alias("common")).agg(F.count(F.lit(1)).alias("found")).filter("found > 1")
    shared = rows.join(common, F.col("shingle") == F.col("common"))
    by_set = Window.partitionBy("set_id")
    rank = F.row_number().over(by_set.orderBy("found", "shingle")) - 1 - F.count(F.lit(1)).over(by_set)
    return (shared.select("set_id", "shingle", rank.alias("rank"))
            .join(sets.select(F.col("set_id").alias("sized"), "n"), F.col("set_id") == F.col("sized"))
            .withColumn("place", F.col("n") + F.col("rank"))
            .filter(F.col("place") <= F.col("n") - needed(F.col("n"), percent))
            .select("set_id", "n", "shingle", "place"))


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (columns a and b, set ids) whose sets are similar enough."""
    left = sets.select(F.col("set_id").alias("a"), F.col("n").alias("n_a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("set_id").alias("b"), F.col("n").alias("n_b"), F.col("shingles").alias("of_b"))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of_a, of_b = batch.column("of_a"), batch.column("of_b")
            keep = []
            for n in range(len(batch)):
                x, y = of_a[n].values.to_numpy(), of_b[n].values.to_numpy()
                both = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(left, "a").join(right, "b").filter(
        (F.col("n_a") * 100 >= F.col("n_b") * percent) & (F.col("n_b") * 100 >= F.col("n_a") * percent))
        .select("a", "b", "of_a", "of_b").mapInArrow(compare, "a long, b long"))


def link_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect exactly the sets connected by similarities of at least ``percent``."""
    rare = stored(rare_shingles(sets, percent), "near-copies-rare")
    leaders = rare.groupBy(F.col("shingle").alias("led")).agg(F.min("set_id").alias("a"))
    # A set is compared with two of its leaders: the one it shares most with, and the smallest.
    shared = (rare.join(leaders, F.col("shingle") == F.col("led")).filter("a <> set_id")
              .groupBy("set_id", "a").agg(F.count(F.lit(1)).alias("both")))
    chosen = F.array(F.max_by("a", F.struct("both", -F.col("a"))), F.min("a"))
    to_leaders = (shared.groupBy(F.col("set_id").alias("b")).agg(F.array_distinct(chosen).alias("leaders"))
                  .select(F.explode("leaders").alias("a"), "b"))
    links = stored(linked(to_leaders, sets, percent), "near-copies-links")
    groups = connected_components(links)

    def with_group(rows: DataFrame) -> DataFrame:
        joined = rows.join(groups, F.col("set_id") == F.col("node"), "left")
        return joined.withColumn("home", F.coalesce("component", "set_id")).drop("node", "component")

    # Sets that share a rare shingle with a group other than their own. Of two linked sets the smaller one
    # has a shared shingle even among fewer of its rarest. What follows the first shared shingle in their
    # common order must suffice for a link, in the set and in some member of the group.
    at_home = stored(with_group(rare), "near-copies-homes")
    share = F.lit(100 + percent)
    hosts = (at_home.filter(F.col("place") <= F.col("n") - F.ceil(2 * F.col("n") * percent / share))
             .groupBy(F.col("shingle").alias("met"), F.col("home").alias("visited"))
             .agg(F.max(F.col("n") - F.col("place")).alias("room"), F.min("n").alias("smallest")))
    partner = F.greatest("smallest", needed(F.col("n"), percent))
    wanted = F.ceil((F.col("n") + partner) * percent / share)
    visits = (at_home.join(hosts, (F.col("shingle") == F.col("met")) & (F.col("home") != F.col("visited"))
                           & (F.col("n") >= F.col("smallest")) & (F.col("room") >= wanted)
                           & (F.col("n") - F.col("place") >= wanted))
              .groupBy("set_id", "visited").agg(F.min(wanted).alias("wanted")))
    visits = stored(visits, "near-copies-visits")
    # The token-group matrix, for the groups that are visited.
    members = with_group(sets).join(
        visits.select(F.col("visited").alias("home")).distinct(), "home", "left_semi")
    matrix = members.select(F.col("home").alias("group"), F.explode("shingles").alias("cell")).distinct()
    guests = visits.join(sets.select(F.col("set_id").alias("guest"), "shingles"), F.col("set_id") == F.col("guest"))
    opened = (guests.select("set_id", "wanted", "visited", F.explode("shingles").alias("shingle"))
              .join(matrix, (F.col("visited") == F.col("group")) & (F.col("shingle") == F.col("cell")))
              .groupBy("set_id", "wanted", "visited").agg(F.count(F.lit(1)).alias("overlap"))
              .filter("overlap >= wanted"))
    sketched = opened.select("set_id", "visited").join(
        sets.select("set_id", F.col("n").alias("guest_n"), F.col("sketch").alias("guest_sketch")), "set_id")
    pairs = (sketched.join(members.select("home", F.col("set_id").alias("member"), "n", "sketch"),
                           (F.col("visited") == F.col("home")) & may_link(percent))
             .select(F.least("set_id", "member").alias("a"), F.greatest("set_id", "member").alias("b")).distinct())
    return links.unionByName(linked(pairs, sets, percent))


def find_near_copies(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id.

    Two documents are linked when their sets of ``words``-word shingles have at
    least ``percent`` hundredths of their union in common; ``component_id`` is the
    smallest ``doc_id`` reachable by links. Texts with fewer words are one
    shingle; empty and missing texts have none and are linked with nothing. Rows
    without an id have no component. Rows that share an id belong together; their first text stands for them.
    """
    texts = id_and_text(docs)
    counts = stored(shingle_counts(texts, words), "near-copies-counts")
    able = counts.filter(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
                         & (F.col("lone") <= F.col("n_shingles") - needed(F.col("n_shingles"), percent)))
    names = stored(able.groupBy(F.col("digest").alias("named")).agg(F.min("doc_id").alias("set_id")), "near-copies-names")
    ids = names.select("set_id").distinct()
    # Most texts are ruled out before the join moves any.
    chosen = (keep_members(texts, "doc_id", ids).join(ids, F.col("doc_id") == F.col("set_id"))
              .groupBy("set_id").agg(F.min("text").alias("text")))
    sets = stored(shingle_sets(chosen, words), "near-copies-sets")
    groups = connected_components(link_sets(sets, percent))
    members = (able.select("doc_id", "digest").join(names, F.col("digest") == F.col("named"))
               .join(groups, F.col("set_id") == F.col("node"), "left")
               .groupBy(F.col("doc_id").alias("member_id"))
               .agg(F.min(F.coalesce("component", "set_id")).alias("component_id")))
    return (counts.join(members, F.col("doc_id") == F.col("member_id"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_near_copy(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """The rows of ``docs``, with all their columns, without the near copies of a document with a smaller id."""
    dropped = (find_near_copies(docs, words, percent).filter("component_id < doc_id")
               .select(F.col("doc_id").alias("_near_copy_id")).distinct())
    return docs.join(dropped, F.col("doc_id").cast("long") == F.col("_near_copy_id"), "left_anti")


def near_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return find_near_copies(read_table(spark, data_dir, "documents"))
