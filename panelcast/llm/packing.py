"""Pack documents into fixed-length sequences whose source mixture stays even.

Each source is a queue of tokens, cut into quanta of ``quantum`` tokens. Deficit
round-robin serves the queues: a queue earns credit by its share of all tokens
and sends its next quantum when the credit suffices, so what it could not send
in one sequence is carried to the next. With fixed shares the turn of every
quantum is known beforehand: quantum i of a queue of q quanta is due at
(i + 1/2) / q. Its place among all quanta is therefore counted, not simulated,
and every task packs its documents alone, whichever sequences they fall in.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.encoding import WordEncoder, tokenizer_path
from panelcast.llm.tables import read_table, slices, stored

TOKEN_SCHEMA = "doc_id long, part int, queue string, queue_start long, n_tokens long, ids binary"
PIECE_SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
                "ids binary")


def _encoded(docs: DataFrame, source_col: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Token ids per document, with its start among the same queue's ids of the same task."""
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, sent = WordEncoder(tokenizer_file), TaskContext.get().partitionId(), {}
        for batch in slices(batches):
            queues = batch.column("queue").to_pylist()
            rows = [encoder.encode(text) + end for text in batch.column("text").to_pylist()]
            starts = []
            for queue, ids in zip(queues, rows):
                starts.append(sent.get(queue, 0))
                sent[queue] = starts[-1] + len(ids) // 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([part] * len(rows), pa.int32()), batch.column("queue"),
                 pa.array(starts, pa.int64()), pa.array([len(r) // 4 for r in rows], pa.int64()),
                 pa.array(rows, pa.binary())],
                ["doc_id", "part", "queue", "queue_start", "n_tokens", "ids"])

    queued = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                         F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                         F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("queue"))
    return queued.mapInArrow(encode, TOKEN_SCHEMA)


def turns(queue: int, own: np.ndarray, quanta: np.ndarray) -> np.ndarray:
    """Places, among the quanta of all queues, of the quanta ``own`` of one queue.

    ``quanta`` holds the number of quanta of every queue. A quantum comes after
    all that are due earlier; of those due at the same time, lower queues go first.
    """
    due = (own + 0.5) / quanta[queue]
    places = own.copy()
    for other, q in enumerate(quanta):
        if other == queue or not q:
            continue
        # The estimate can be off by one from rounding, so the exact due times decide.
        ahead = np.clip(np.floor(due * q - 0.5).astype(np.int64) - 1, 0, q)
        for _ in range(4):
            theirs = (ahead + 0.5) / q
            ahead += (ahead < q) & ((theirs < due) | ((theirs == due) & (other < queue)))
        places += ahead
    return places


def pack_documents(docs: DataFrame, tokenizer_file: str, source_col: str = "source", length: int = 2048,
                   quantum: int = 256, end_id: int = 1, max_queues: int = 256) -> DataFrame:
    """Pieces of documents and their places in sequences of ``length`` tokens.

    ``docs`` needs ``doc_id``, ``text`` and ``source_col``; a missing text is
    empty and has only ``end_id``, a missing source is a queue of its own. The
    largest ``max_queues - 1`` sources have their own queues and the others
    share one, so the mixture stays small however many sources there are.
    Every sequence is full but the last. Returns doc_id, start (ids of the
    document before the piece), length, doc_tokens, sequence_id, offset and ids.
    """
    if length % quantum:
        raise ValueError("length must be a multiple of quantum")
    tokens = stored(_encoded(docs, source_col, tokenizer_file, end_id), "packing-tokens")
    sizes = tokens.groupBy("queue").agg(F.sum("n_tokens").alias("tokens"))
    largest = sizes.orderBy(F.desc("tokens"), "queue").limit(max_queues - 1).collect()
    names = {row["queue"]: n for n, row in enumerate(largest)}
    shared = len(names)
    number = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in names.items() for x in kv]), F.col("queue")),
                        F.lit(shared)) if names else F.lit(shared)
    parts = (tokens.groupBy("part", "queue").agg(F.sum("n_tokens").alias("part_tokens"))
             .withColumn("queue_no", number))
    in_turn = Window.partitionBy("queue_no").orderBy("part", "queue")
    parts = parts.select(F.col("part").alias("in_part"), F.col("queue").alias("in_queue"), "queue_no",
                         (F.sum("part_tokens").over(in_turn) - F.col("part_tokens")).alias("part_start"))
    if shared < max_queues - 1:
        # Few sources, so few rows: the ids need not be shuffled to meet them.
        parts = F.broadcast(parts)
    totals = np.zeros(shared + 1, np.int64)
    for row in sizes.groupBy(number.alias("n")).agg(F.sum("tokens").alias("tokens")).collect():
        totals[row["n"]] = row["tokens"]
    quanta, tails = totals // quantum, totals % quantum
    # The last, shorter quanta follow all full ones, so full ones never straddle a sequence.
    tail_at = quanta.sum() * quantum + np.cumsum(tails) - tails

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            queue, at, n = (batch.column(c).to_numpy() for c in ("queue_no", "at", "n_tokens"))
            first = at // quantum
            count = -(-(at + n) // quantum) - first
            doc = np.repeat(np.arange(len(n)), count)
            turn = first[doc] + np.arange(len(doc)) - (np.cumsum(count) - count)[doc]
            low = np.maximum(at[doc], turn * quantum)
            high = np.minimum((at + n)[doc], (turn + 1) * quantum)
            to = tail_at[queue[doc]] + low - turn * quantum
            for q in np.unique(queue):
                full = (queue[doc] == q) & (turn < quanta[q])
                to[full] = turns(q, turn[full], quanta) * quantum + (low - turn * quantum)[full]
            # Only a shorter quantum at the end can cross into the next sequence: cut it there.
            edge = (to // length + 1) * length
            parts = 1 + (to + high - low > edge)
            second = np.arange(parts.sum()) > np.repeat(np.cumsum(parts) - parts, parts)
            doc, low, high, to, edge = (np.repeat(x, parts) for x in (doc, low, high, to, edge))
            middle = low + edge - to
            high = np.where(~second & (middle < high), middle, high)
            low, to = np.where(second, middle, low), np.where(second, edge, to)
            # The pieces follow each other as the ids do, so they share the batch's bytes.
            ids = batch.column("ids")
            ends = np.concatenate([[0], np.cumsum(4 * (high - low))]).astype(np.int32)
            data = pa.py_buffer(b"".join(x.as_buffer() for x in ids))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), pa.array(low - at[doc]), pa.array(high - low),
                 pa.array(n[doc]), pa.array(to // length), pa.array(to % length),
                 pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(ends), data])],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    placed = (tokens.join(parts, (F.col("part") == F.col("in_part")) & (F.col("queue") == F.col("in_queue")))
              .select("doc_id", "queue_no", (F.col("part_start") + F.col("queue_start")).alias("at"),
                      "n_tokens", "ids"))
    return placed.mapInArrow(place, PIECE_SCHEMA)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens; one row per piece, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path(tokenizer_file))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
