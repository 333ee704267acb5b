"""Token ids in ORC files, ordered by document id.

ORC stores the ids run-length encoded in stripes that tasks read in parallel.
Row indexes and a Bloom filter on ``doc_id`` in every stripe let a reader that
wants certain documents skip the stripes and row groups without them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.encoding import kept_encoder, tokenizer_path
from panelcast.llm.tables import id_and_text, read_table
from panelcast.session import run_dir

FILE_SCHEMA = "doc_id long, part int, part_start long, n_tokens long, ids array<int>"

ORC_OPTIONS = {
    "orc.create.index": "true",
    "orc.row.index.stride": "2000",
    "orc.stripe.size": str(64 << 20),
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "compression": "zstd",
}


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1) -> None:
    """Encode every text and write its ids to ORC files below ``path``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Each
    document ends with ``end_id``; an empty or missing text has only that id.
    Files follow each other by ascending ``doc_id`` (missing ids first), rows
    that share an id by text. ``part`` numbers the files and ``part_start``
    counts the ids before a document within its file.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = kept_encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        for batch in batches:
            rows = [encoder.encode(text) + end for text in batch.column("text").to_pylist()]
            sizes = np.array([len(r) // 4 for r in rows], np.int64)
            ends = np.cumsum(sizes)
            offsets = np.concatenate([[0], ends]).astype(np.int32)
            ids = pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(rows), np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(len(rows), part, np.int32)),
                 pa.array(before + ends - sizes), pa.array(sizes), ids],
                ["doc_id", "part", "part_start", "n_tokens", "ids"])
            before += int(sizes.sum())

    ordered = id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, FILE_SCHEMA).write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None) -> DataFrame:
    """Documents of the token files: doc_id, start, n_tokens, ids.

    ``start`` counts the ids of all documents before this one. With ``doc_ids``
    only these documents are read; stripes without them are skipped.
    """
    files = spark.read.schema(FILE_SCHEMA).orc(path)
    # One row per file: the running total over them gives each file's first position.
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    starts = totals.select(F.col("part").alias("file_part"), (
        F.sum("part_tokens").over(Window.orderBy("part")) - F.col("part_tokens")).alias("file_start"))
    if doc_ids is not None:
        files = files.filter(F.col("doc_id").isin(*doc_ids))
    return (files.join(F.broadcast(starts), F.col("part") == F.col("file_part"))
            .select("doc_id", (F.col("file_start") + F.col("part_start")).alias("start"), "n_tokens", "ids"))


def with_checksum(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the checksum of the ids as little-endian 32-bit integers."""

    def checksum(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values = ids.flatten().to_numpy(zero_copy_only=False).astype("<u4")
            ends = np.cumsum(batch.column("n_tokens").to_numpy())
            sums = [zlib.crc32(values[a:b]) for a, b in zip(np.concatenate([[0], ends[:-1]]), ends)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "start", "n_tokens")), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(checksum, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_index(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write all documents as token files and report, from the files, where each one lies."""
    path = run_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_path(tokenizer_file))
    return with_checksum(read_token_files(spark, path))
