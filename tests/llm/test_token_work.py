"""Token files and packing: exact round trips against encoding each text as a whole."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from llm_rows import texts_of
from panelcast.llm import packing, token_files
from panelcast.llm.encoding import WordEncoder, tokenizer_path
from panelcast.llm.tables import slices


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids + [1], "<u4")


def test_words_encoded_alone_give_the_ids_of_the_whole_text(encode):
    encoder = WordEncoder(tokenizer_path(), limit=3)
    for text in ["", " ", "it's  a\n\ntest", "don't stop now\x1c!!  x", "é ́a İstanbul ΣΑΣ",
                 "Été, ÑANDÚ?! straße... ŉx ½ª µm Ǆ × naïve-ÿ İx ſ", "a<|endoftext|>b <|startoftext|>", "\r\n tabs\tand\x0bmore 12345 ½ 漢字仮名 \U0001F600!?"]:
        assert encoder.encode(text) == encode(text)[:-1].tobytes(), text


def test_token_files_hold_every_document_in_order(spark, documents, encode, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(documents, path, tokenizer_path())
    got = sorted(token_files.with_checksum(token_files.read_token_files(spark, path)).collect())
    start, want = 0, []
    for doc_id, text in texts_of(documents):
        ids = encode(text)
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert [tuple(row) for row in got] == want


def test_reading_some_documents_prunes_by_their_ids(spark, odd_documents, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(odd_documents, path, tokenizer_path())
    everything = {row["doc_id"]: row for row in token_files.read_token_files(spark, path).collect()}
    some = token_files.read_token_files(spark, path, [7, 20, 999])
    assert {row["doc_id"]: row for row in some.collect()} == {n: everything[n] for n in (7, 20)}
    plan = some._jdf.queryExecution().toString()
    assert "PushedFilters: [In(doc_id" in plan


def test_pieces_rebuild_every_document_and_fill_every_sequence(documents, encode):
    pieces = packing.pack_documents(documents, tokenizer_path(), length=512, quantum=64).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for piece in pieces:
        assert len(piece["ids"]) == 4 * piece["length"] > 0
        by_doc[piece["doc_id"]].append(piece)
        by_sequence[piece["sequence_id"]].append(piece)
    wanted = dict(texts_of(documents))
    assert set(by_doc) == set(wanted)
    for doc_id, parts in by_doc.items():
        ids = encode(wanted[doc_id]).tobytes()
        parts.sort(key=lambda p: p["start"])
        assert b"".join(bytes(p["ids"]) for p in parts) == ids
        assert all(p["doc_tokens"] == len(ids) // 4 for p in parts)
        assert [p["start"] for p in parts] == [0, *np.cumsum([p["length"] for p in parts])[:-1].tolist()]
    assert sorted(by_sequence) == list(range(len(by_sequence)))
    for number, parts in by_sequence.items():
        parts.sort(key=lambda p: p["offset"])
        ends = np.cumsum([p["length"] for p in parts]).tolist()
        assert [p["offset"] for p in parts] == [0, *ends[:-1]]
        assert ends[-1] == 512 or number == len(by_sequence) - 1


def test_ids_are_packed_where_they_were_written(spark, odd_documents):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = packing.pack_documents(odd_documents, tokenizer_path())._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_slices_hold_all_rows_in_order():
    rows = pa.RecordBatch.from_arrays([pa.array(range(2500))], ["n"])
    parts = list(slices([rows, rows]))
    assert max(map(len, parts)) <= 1000
    assert [n for part in parts for n in part.column("n").to_pylist()] == 2 * list(range(2500))


def test_every_sequence_has_the_mixture_of_the_whole(stored_documents):
    pieces = packing.pack_documents(stored_documents, tokenizer_path(), length=2048, quantum=64, max_queues=8)
    sources = stored_documents.select("doc_id", "source")
    rows = pieces.join(sources, "doc_id").groupBy("sequence_id", "source").agg(F.sum("length").alias("n")).collect()
    total = Counter()
    for row in rows:
        total[row["source"]] += row["n"]
    hot, tokens = total.most_common(1)[0]
    share = tokens / sum(total.values())
    full = max(row["sequence_id"] for row in rows) - 2
    for number in range(full):
        here = sum(row["n"] for row in rows if (row["sequence_id"], row["source"]) == (number, hot))
        assert abs(here - share * 2048) <= 4 * 64


def test_turns_number_all_quanta_once():
    quanta = np.array([7, 0, 100, 1, 33])
    places = np.concatenate([packing.turns(q, np.arange(n), quanta) for q, n in enumerate(quanta) if n])
    assert sorted(places.tolist()) == list(range(141))
