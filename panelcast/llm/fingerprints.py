"""Find, for every row, which of its fingerprints also occur in other rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from panelcast.llm.tables import ROWS_AT_ONCE

# A task sorts so many fingerprints, or the fingerprints of so many rows, at a time.
CHUNK_PRINTS, CHUNK_ROWS = 1_000_000, 1 << 16
# Characters whose fingerprints may meet in one group.
BUCKET_CHARS = 24_000_000

SENT = "bucket long, base long, prints binary, rows binary, ids array<string>, notes array<string>, sizes binary, known array<binary>"
FOUND = "row_key long, id string, note string, sent long, prints binary"


def short(prints: np.ndarray) -> np.ndarray:
    """The 32 bits by which fingerprints are compared; a chance match only adds a candidate."""
    return (prints >> np.uint64(32)).astype("<u4")


def _chunk(base: int, ids: list[str], notes: list[str | None], prints: list[np.ndarray], buckets: int) -> pa.RecordBatch:
    """Fingerprints of some rows by bucket, and those already repeated among these rows."""
    sizes = np.array([len(p) for p in prints], np.int64)
    values, row = np.concatenate(prints), np.repeat(np.arange(len(ids), dtype=np.uint16), sizes)
    prints.clear()
    order = np.argsort(values)
    values, row = values[order], row[order]
    same = values[1:] == values[:-1]
    first = np.concatenate([[True], ~same])[:len(values)]
    repeated = np.concatenate([same, [False]])[:len(values)] | ~first
    by_row = np.argsort(row[repeated], kind="stable")
    bounds = np.searchsorted(row[repeated][by_row], np.arange(len(ids) + 1))
    here = short(values[repeated])[by_row]
    known = [here[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
    # One holder per fingerprint is enough to tell the other chunks.
    values, row = values[first], row[first]
    bucket = (values % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    values, row = short(values)[order], row[order]
    numbers, starts = np.unique(bucket[order], return_index=True)
    ends = [*starts[1:].tolist(), len(values)]
    rows = [(number, base, values[a:b].tobytes(), row[a:b].tobytes(), None, None, None, None)
            for number, a, b in zip(numbers.tolist(), starts.tolist(), ends)]
    rows.append((base % buckets, base, None, None, ids, notes, sizes.tobytes(), known))
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.string()), pa.list_(pa.string()),
             pa.binary(), pa.list_(pa.binary())]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                      ["bucket", "base", "prints", "rows", "ids", "notes", "sizes", "known"])


def _meet(table: pa.Table) -> pa.Table:
    """Fingerprints of one bucket that at least two chunks sent, by row."""
    prints, keys, found = [np.zeros(0, "<u4")], [np.zeros(0, np.int64)], []
    for part in table.to_pylist():
        if part["prints"] is None:
            rows = zip(part["ids"], part["notes"], np.frombuffer(part["sizes"], np.int64).tolist(), part["known"])
            found += [(part["base"] + n, *row) for n, row in enumerate(rows)]
        else:
            prints.append(np.frombuffer(part["prints"], "<u4"))
            keys.append(part["base"] + np.frombuffer(part["rows"], np.uint16).astype(np.int64))
    prints, keys = np.concatenate(prints), np.concatenate(keys)
    order = np.argsort(prints)
    same = prints[order][1:] == prints[order][:-1]
    repeated = order[(np.concatenate([same, [False]]) | np.concatenate([[False], same]))[:len(order)]]
    repeated = repeated[np.argsort(keys[repeated], kind="stable")]
    rows, starts = np.unique(keys[repeated], return_index=True)
    ends = [*starts[1:].tolist(), len(repeated)]
    found += [(key, None, None, 0, prints[repeated[a:b]].tobytes()) for key, a, b in zip(rows.tolist(), starts.tolist(), ends)]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    columns = zip(*found) if found else [()] * 5
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["row_key", "id", "note", "sent", "prints"])


def repeated_fingerprints(rows: DataFrame, chars: int,
                          maker: Callable[[], Callable[[list], Iterable[tuple[np.ndarray, str | None]]]]) -> DataFrame:
    """Fingerprints of each row that other rows have too: row_key, id, note, sent and prints.

    ``rows`` has the columns id (string) and content, with ``chars`` characters
    in all. ``maker`` gives each task a function that finds, for each of several contents,
    its distinct 64-bit fingerprints and a note to pass on. The result has several rows for one input
    row, with the same ``row_key``: one holds its id, its note and the number of
    its fingerprints, and each may hold some of its repeated ones as 32-bit
    integers. None is missed; a few may be
    there by chance. A chunk of rows sends each fingerprint once, so one found in
    a large share of all rows does not gather them in one task.
    """
    buckets = max(8 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + chars // BUCKET_CHARS)

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make, base = maker(), TaskContext.get().partitionId() << 40
        ids, notes, prints, held = [], [], [], 0
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                for name, (made, note) in zip(part.column("id").to_pylist(), make(part.column("content").to_pylist())):
                    ids.append(name)
                    notes.append(note)
                    prints.append(made)
                    held += len(made)
                    if held >= CHUNK_PRINTS or len(ids) == CHUNK_ROWS:
                        yield _chunk(base, ids, notes, prints, buckets)
                        base += len(ids)
                        ids, notes, prints, held = [], [], [], 0
        if ids:
            yield _chunk(base, ids, notes, prints, buckets)

    return rows.select("id", "content").mapInArrow(send, SENT).groupBy("bucket").applyInArrow(_meet, FOUND)
