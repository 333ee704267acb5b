"""Drop lines that many documents share, such as menus, notices and boilerplate.

Every line is normalised and hashed, and Spark counts the documents of each
hash. A line in too many documents is dropped everywhere except in one of them,
and each text is put together again from its remaining lines in their order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.tables import id_and_text, read_table

WHITE_SPACE = b" \t\n\x0b\x0c\r"


def line_hashes(text: str, min_chars: int) -> list[bytes | None]:
    """A 16-byte hash for every line of ``text``, or None for lines under ``min_chars``.

    Lines are compared without white space at their ends and with A-Z in lower case.
    """
    keys = [line.strip(WHITE_SPACE) for line in text.encode().lower().split(b"\n")]
    return [hashlib.blake2b(key, digest_size=16).digest()
            if len(key) >= min_chars and len(key.decode()) >= min_chars else None for key in keys]


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_documents: int = 5) -> DataFrame:
    """Texts without the lines that at least ``min_documents`` documents hold.

    Returns one row per row of ``docs``: doc_id, n_lines (before dropping),
    n_dropped and text. The document with the largest ``doc_id`` keeps its copies
    of a line. Missing and empty texts have one empty line. Rows that share an id
    count as separate documents; rows without an id never keep a shared line that
    another document holds. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    texts = id_and_text(docs)

    def hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc, key) for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
                    for key in dict.fromkeys(line_hashes(text, min_chars)) if key]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()),
                                              pa.array([r[1] for r in rows], pa.binary())], ["line_doc", "line"])

    lines = texts.mapInArrow(hashes, "line_doc long, line binary")
    shared = (lines.groupBy(F.col("line").alias("shared_line"))
              .agg(F.count(F.lit(1)).alias("documents"), F.max("line_doc").alias("keeper"))
              .filter(F.col("documents") >= min_documents))
    drops = (lines.join(shared, F.col("line") == F.col("shared_line"))
             .filter(~F.col("line_doc").eqNullSafe(F.col("keeper")))
             .groupBy("line_doc").agg(F.collect_set("line").alias("drops")))

    def rebuild(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, dropped = [], [], []
            for text, drop in zip(batch.column("text").to_pylist(), batch.column("drops").to_pylist()):
                parts = text.split("\n")
                kept = parts
                if drop:
                    drop = set(drop)
                    kept = [part for part, key in zip(parts, line_hashes(text, min_chars)) if key not in drop]
                texts.append("\n".join(kept))
                counts.append(len(parts))
                dropped.append(len(parts) - len(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()),
                 pa.array(texts, pa.string())], ["doc_id", "n_lines", "n_dropped", "text"])

    return (texts.join(drops, F.col("doc_id").eqNullSafe(F.col("line_doc")), "left")
            .select("doc_id", "text", "drops")
            .mapInArrow(rebuild, "doc_id long, n_lines long, n_dropped long, text string"))


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many of its lines go and a checksum of the text that stays."""
    cleaned = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
