"""Find passages of benchmark items inside documents, also when lightly edited.

Item and document are compared by their letters and digits alone, in lower case.
By the q-gram lemma, a stretch of text within e edits of an item of m characters
shares at least m - q + 1 - q * e of its q-grams, and these lie on neighbouring
diagonals (position in the text minus position in the item). So shared q-grams
are counted in overlapping bands of diagonals, bands below that bound are passed
over, and the rest are verified by a banded alignment.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.tables import id_and_text, read_table

Q = 8
TABLE_BITS = 22
# Items are compared in blocks of about so many characters, so what executors receive stays bounded.
BLOCK_CHARS = 1 << 24
# Q-grams found more often than this in one item tell little about where it lies.
REPEATS = 4
# Shared q-grams and alignment cells handled at once, so that repetitive texts need no more memory than others.
AT_ONCE = 1 << 20

_NO_WORD = bytes(b for b in range(128) if not chr(b).isalnum())
_KEPT = np.array([b not in _NO_WORD for b in range(256)])


def squeeze(text: str) -> bytes:
    """Letters and digits of a text, with A-Z in lower case."""
    return text.encode().lower().translate(None, _NO_WORD)


def grams(letters: bytes) -> np.ndarray:
    """Every q-gram of a byte string as one 64-bit number."""
    return np.ndarray((max(len(letters) - Q + 1, 0),), "<u8", letters, 0, (1,)) if len(letters) >= Q else np.zeros(0, "<u8")


def align(item: np.ndarray, texts: np.ndarray, first: np.ndarray, last: np.ndarray, low: int, high: int,
          anywhere: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``texts``, the fewest edits that turn ``item`` into a stretch of it, and that stretch's end.

    Only positions ``first`` to ``last`` of a row belong to its text. Alignments
    stay on diagonals ``low`` to ``high``. The stretch may end anywhere; it starts
    anywhere too, or else with the row.
    """
    steps = np.arange(high - low + 1, dtype=np.int32)
    worst = np.int32(len(item) + texts.shape[1])
    shift = max(0, -low)
    padded = np.full((len(texts), shift + max(texts.shape[1], len(item) + high + 1)), -1, np.int16)
    padded[:, shift:shift + texts.shape[1]] = texts
    first, last = first[:, None], last[:, None]
    # row[k]: edits when the item's first i characters end at text position i + low + k.
    ends = steps + low
    row = np.where((ends >= first) & (ends <= last), 0 if anywhere else ends, worst)
    for i, character in enumerate(item):
        at = i + low + shift
        row_next = row + (padded[:, at:at + len(steps)] != character)
        row_next[:, :-1] = np.minimum(row_next[:, :-1], row[:, 1:] + 1)
        row = np.minimum.accumulate(row_next - steps, axis=1) + steps
        ends = ends + 1
        row[(ends < first) | (ends > last)] = worst
    best = row.argmin(axis=1)
    return row[np.arange(len(row)), best], len(item) + low + best


class ItemIndex:
    """The q-grams of a block of items, ready to be looked up from documents."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float):
        squeezed = [(item_id, squeeze(text or "")) for item_id, text in items]
        squeezed = [(item_id, letters) for item_id, letters in squeezed if len(letters) >= Q]
        self.ids = [item_id for item_id, _ in squeezed]
        self.letters = [np.frombuffer(letters, np.uint8).astype(np.int16) for _, letters in squeezed]
        sizes = np.array([len(x) for x in self.letters], np.int64)
        # However large the share, the budget leaves half of an item's q-grams to be found.
        self.edits = np.minimum(sizes * edit_share, (sizes - Q + 1) / (2 * Q)).astype(np.int64)
        self.bound = sizes - Q + 1 - Q * self.edits
        self.longest = int((sizes + self.edits).max(initial=0))
        values = np.concatenate([grams(letters) for _, letters in squeezed] or [np.zeros(0, "<u8")])
        owner = np.repeat(np.arange(len(sizes)), np.maximum(sizes - Q + 1, 0))
        place = np.arange(len(values)) - np.repeat(np.cumsum(sizes - Q + 1) - (sizes - Q + 1), sizes - Q + 1)
        order = np.argsort(values, kind="stable")
        values, owner, place = values[order], owner[order], place[order]
        # An edit spoils at most Q of any chosen q-grams, so an item with enough rare ones is found by these alone.
        starts = np.flatnonzero(np.r_[True, (np.diff(values) != 0) | (np.diff(owner) != 0)][:len(values)])
        lengths = np.diff(np.r_[starts, len(values)])
        rare = np.repeat(lengths, lengths) <= REPEATS
        by_rare = np.bincount(owner[rare], minlength=len(sizes)) - Q * self.edits
        enough = 2 * by_rare >= self.bound
        self.bound = np.where(enough, by_rare, self.bound)
        self.fewest = int(self.bound.min()) if len(sizes) else 1
        used = rare | ~enough[owner]
        values, self.owner, self.place = values[used], owner[used], place[used]
        self.values, self.first, self.count = np.unique(values, return_index=True, return_counts=True)
        self.table = np.zeros(1 << TABLE_BITS, bool)
        self.table[self.slot(self.values)] = True

    @staticmethod
    def slot(values: np.ndarray) -> np.ndarray:
        return (values * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """Passages of items in ``text`` as (item_id, start, end, edits), positions in characters."""
        letters = squeeze(text)
        values = grams(letters)
        if not len(values) or not len(self.values):
            return []
        at = np.flatnonzero(self.table[self.slot(values)])
        known = np.searchsorted(self.values, values[at])
        hit = self.values[np.minimum(known, len(self.values) - 1)] == values[at]
        at, known = at[hit], known[hit]
        # An item needs its shared q-grams within its own length, so thinly spread ones are chance.
        close = at[self.fewest - 1:] - at[:max(len(at) - self.fewest + 1, 0)] <= self.longest
        if not close.any():
            return []
        runs = np.zeros(len(at) + 1, np.int64)
        np.add.at(runs, np.flatnonzero(close), 1)
        np.add.at(runs, np.flatnonzero(close) + self.fewest, -1)
        dense = np.cumsum(runs[:-1]) > 0
        at, known = at[dense], known[dense]
        # Bands of twice the budget that overlap by half: any alignment lies within one of them.
        lanes = len(letters) + 2 * self.longest
        totals = np.cumsum(self.count[known])
        cuts = np.searchsorted(totals, np.arange(AT_ONCE, totals[-1], AT_ONCE))
        parts = [self._bands(*part, lanes) for part in zip(np.split(at, cuts), np.split(known, cuts))]
        bands, part_of = np.unique(np.concatenate([bands for bands, _ in parts]), return_inverse=True)
        shared = np.bincount(part_of, np.concatenate([counts for _, counts in parts]), len(bands))
        bands = bands[shared >= self.bound[bands // lanes]]
        owners = bands // lanes
        found = []
        for item in np.unique(owners).tolist():
            width = int(self.edits[item]) + 1
            diagonals = (bands[owners == item] % lanes - self.longest) * width
            size = max(1, AT_ONCE // (4 * width + len(self.letters[item])))
            for n in range(0, len(diagonals), size):
                found += [(item, *passage) for passage in self._verify(letters, item, diagonals[n:n + size])]
        return self._in_text(text, found)

    def _bands(self, at: np.ndarray, known: np.ndarray, lanes: int) -> tuple[np.ndarray, np.ndarray]:
        """Bands with q-grams shared at text positions ``at``, and how many each has."""
        times = self.count[known]
        entry = np.repeat(self.first[known] - np.cumsum(times) + times, times) + np.arange(times.sum())
        owner, diagonal = self.owner[entry], np.repeat(at, times) - self.place[entry]
        lane = owner * lanes + diagonal // (self.edits[owner] + 1) + self.longest
        return np.unique(np.concatenate([lane, lane - 1]), return_counts=True)

    def _verify(self, letters: bytes, number: int, diagonals: np.ndarray) -> list[tuple[int, int, int]]:
        """Passages (start, end, edits) of one item that lie in the bands from ``diagonals`` on."""
        item, budget = self.letters[number], int(self.edits[number])
        text = np.frombuffer(letters, np.uint8)

        def windows(begin: np.ndarray, width: int, step: int = 1) -> np.ndarray:
            places = begin[:, None] + step * np.arange(width)
            return np.where((places >= 0) & (places < len(text)), text[places.clip(0, len(text) - 1)].astype(np.int16), -1)

        begin = diagonals - budget
        width = len(item) + 4 * budget + 2
        edits, length = align(item, windows(begin, width), np.maximum(-begin, 0), np.minimum(width, len(text) - begin),
                              0, 4 * budget + 1)
        within = edits <= budget
        begin, edits, end = begin[within], edits[within], (begin + length)[within]
        if len(end) and edits.any():
            # Aligned backwards from its end, a passage shows where it starts.
            room = end - np.maximum(begin, 0)
            _, back = align(item[::-1], windows(end - 1, len(item) + budget, -1), np.zeros_like(room), room,
                            -budget, budget, anywhere=False)
            length = np.where(edits > 0, back, len(item))
        else:
            length = np.full(len(end), len(item))
        return list(zip((end - length).tolist(), end.tolist(), edits.tolist()))

    def _in_text(self, text: str, found: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
        passages: list[tuple[int, int, int, int]] = []
        taken: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for item, start, end, edits in sorted(found, key=lambda x: (x[0], x[3], x[1])):
            spans = taken[item]
            after = bisect_left(spans, (start, end))
            if (after == 0 or spans[after - 1][1] <= start) and (after == len(spans) or end <= spans[after][0]):
                spans.insert(after, (start, end))
                passages.append((item, start, end, edits))
        if not passages:
            return []
        data = text.encode()
        places = np.flatnonzero(_KEPT[np.frombuffer(data, np.uint8)])
        # Characters that begin before each byte; bytes 128 to 191 continue a character.
        characters = np.r_[0, np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)]
        return [(self.ids[item], int(characters[places[start]]), int(characters[places[end - 1] + 1]), edits)
                for item, start, end, edits in sorted(passages, key=lambda x: (x[1], x[0]))]


def item_blocks(items: DataFrame, edit_share: float) -> Iterator[ItemIndex]:
    """Indexes that together hold all items, each of a bounded number of characters."""
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    for n in range(blocks):
        block = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == n)
        yield ItemIndex([tuple(row) for row in block.collect()], edit_share)


def find_benchmark_leaks(docs: DataFrame, items: DataFrame, edit_share: float = 0.05) -> DataFrame:
    """Where documents hold an item, with edits of at most ``edit_share`` of its letters.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns are
    ignored. One row per passage: doc_id, item_id, start and end (characters of
    the document) and edits. Missing and empty texts hold nothing; items of fewer
    than eight letters are too common to count. Repeated items are reported each.
    """
    texts = id_and_text(docs)

    def search(index: ItemIndex) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(doc_id, *passage) for doc_id, text in zip(batch.column("doc_id").to_pylist(),
                                                                   batch.column("text").to_pylist())
                        for passage in shared.value.find(text)]
                columns = list(zip(*rows)) if rows else [()] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                 ["doc_id", "item_id", "start", "end", "edits"])

        return texts.mapInArrow(scan, "doc_id long, item_id long, start long, end long, edits long")

    return reduce(DataFrame.unionByName, map(search, item_blocks(items, edit_share)))


def drop_leaking_documents(docs: DataFrame, items: DataFrame, edit_share: float = 0.05) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no passage of any item."""

    def clean(index: ItemIndex):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        @F.pandas_udf("boolean")
        def holds_none(texts):
            return texts.__class__([not shared.value.find(text or "") for text in texts], dtype=bool)

        return holds_none(F.col("text").cast("string"))

    for index in item_blocks(items, edit_share):
        docs = docs.filter(clean(index))
    return docs


def benchmark_leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of stored benchmark items in all documents."""
    return find_benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
