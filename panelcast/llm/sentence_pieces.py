"""Encode texts into sentence pieces that know which source bytes they stand for, and decode them.

A piece model first normalises a text: the longest source string that its compiled
character map knows at a position gives way to the map's replacement, and white
space becomes the mark ``▁``. The encoder records for every normalised character
where its source began, so each piece can be projected back to the bytes of the
original text, also where one character became several or the other way round.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, NormalizerSpec

from panelcast.llm.tables import id_and_text, read_table

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE = "▁"
# Characters of text encoded before the results are handed on.
CHARS_PER_BATCH = 500_000


def model_path(path: str | None = None) -> str:
    """``path``, or the default piece model in the folder named by TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


class CharacterMap:
    """Normalise texts by longest-prefix replacement, remembering where each character came from."""

    def __init__(self, changes: Iterable[tuple[str, str]], add_prefix: bool, join_spaces: bool):
        self.changes = dict(changes)
        self.add_prefix, self.join_spaces = add_prefix, join_spaces
        self.sizes: dict[str, list[int]] = {}
        for size, first in sorted({(len(source), source[0]) for source in self.changes}, reverse=True):
            self.sizes.setdefault(first, []).append(size)

    def _replace(self, text: str) -> tuple[str, np.ndarray]:
        """The text after all replacements, and for each of its characters the source character."""
        out, at, places = [], 0, []
        while at < len(text):
            for size in self.sizes.get(text[at], ()):
                change = self.changes.get(text[at:at + size])
                if change is not None:
                    break
            else:
                size, change = 1, text[at]
            out.append(change)
            places.append(at)
            at += size
        return "".join(out), np.repeat(np.array(places, np.int64), [len(c) for c in out])

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text and the byte at which the source of each character begins.

        The second result has one more element, the byte behind the last source.
        """
        if not text:
            return "", np.zeros(1, np.int64)
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        ends = np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF))
        source = np.concatenate([[0], ends])
        if self.sizes and not self.sizes.keys().isdisjoint(text):
            text, places = self._replace(text)
            source = np.concatenate([source[places], source[-1:]])
        if self.join_spaces:
            blank = np.frombuffer(text.encode("utf-32-le"), "<u4") == 32
            words = np.flatnonzero(~blank)
            if not len(words):
                return "", source[-1:]
            kept = np.flatnonzero(~(blank & np.concatenate([[True], blank[:-1]])))
            kept = kept[kept <= words[-1]]
            text, source = "".join(map(text.__getitem__, kept)), source[np.append(kept, words[-1] + 1)]
        if self.add_prefix:
            text, source = " " + text, np.concatenate([source[:1], source])
        return text.replace(" ", SPACE), source


class PieceEncoder:
    """Encode texts exactly as the model's own library does, with the source bytes of every piece.

    The model must spell unknown characters in bytes. Models with symbols that a user
    defined are not supported.
    """

    def __init__(self, path: str):
        model = ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        if not model.trainer_spec.byte_fallback:
            raise ValueError(f"{path} has no pieces for single bytes")
        rules = model.normalizer_spec
        changes = SentencePieceNormalizer(model_file=path).decompile() if rules.precompiled_charsmap else []
        self.characters = CharacterMap(changes, rules.add_dummy_prefix, rules.remove_extra_whitespaces)
        # Texts arrive normalised, so the model gets no rules of its own.
        rules.CopyFrom(NormalizerSpec(name="identity", add_dummy_prefix=False, remove_extra_whitespaces=False,
                                      escape_whitespaces=False))
        self.model = SentencePieceProcessor(model_proto=model.SerializeToString())
        self.is_byte = np.array([piece.type == ModelProto.SentencePiece.BYTE for piece in model.pieces])
        self.lengths = np.array([len(piece.piece) for piece in model.pieces], np.int64)
        # Pieces like <0x9F>, which continue the UTF-8 form of a character.
        self.continues = np.array([byte and piece.piece[3] in "89AB" for byte, piece in zip(self.is_byte, model.pieces)])

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Piece ids of ``text``, and the source bytes [begin, end) that each piece stands for."""
        text, source = self.characters.normalise(text)
        ids = np.asarray(self.model.encode_as_numpy(text), np.int32)
        # Of the bytes that spell one character, the last one stands for it.
        last = ~np.append(self.continues[ids[1:]], False)[:len(ids)]
        ends = np.cumsum(np.where(self.is_byte[ids], last, self.lengths[ids]))
        begins = np.concatenate([[0], ends[:-1]])[:len(ids)]
        return ids, source[begins], source[ends]


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Runs of rows that hold about ``CHARS_PER_BATCH`` bytes of text together, or one longer text."""
    start, ends = 0, np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + CHARS_PER_BATCH, "right")))
        yield start, stop - start
        start = stop


def encode_texts(docs: DataFrame, model_file: str, decode: bool = False) -> DataFrame:
    """Pieces of every whole text: doc_id, ids, begins and ends, one row per row of ``docs``.

    Piece ``n`` has the id ``ids[n]`` and stands for the UTF-8 bytes from
    ``begins[n]`` up to ``ends[n]`` of the text. No begin or end ids are added.
    With ``decode``, a column ``decoded`` holds the text that the ids spell (see
    ``decode_ids``). A missing or empty text has no pieces; repeated rows and missing
    ids are kept. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    names = ["doc_id", "ids", "begins", "ends"] + ["decoded"] * decode

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model_file)
        decoder = SentencePieceProcessor(model_file=model_file) if decode else None
        for batch in batches:
            for part in _slices(batch.column("text")):
                rows = [encoder.encode(text) for text in batch.column("text").slice(*part).to_pylist()]
                offsets = np.concatenate([[0], np.cumsum([len(row[0]) for row in rows])]).astype(np.int32)
                columns = [pa.ListArray.from_arrays(offsets, np.concatenate(column).astype(np.int32)) for column in zip(*rows)]
                if decode:
                    columns.append(pa.array([decoder.decode(row[0].tolist()) if len(row[0]) else "" for row in rows], pa.string()))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(*part), *columns], names)

    schema = "doc_id long, ids array<int>, begins array<int>, ends array<int>" + ", decoded string" * decode
    return id_and_text(docs).mapInArrow(encode, schema)


def decode_ids(pieces: DataFrame, model_file: str) -> DataFrame:
    """The text that each row's ``ids`` spell: doc_id, ids and decoded.

    The result is the normalised text, with spaces for their marks and without
    the space that encoding puts before it. Missing ids decode to an empty text.
    """

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SentencePieceProcessor(model_file=model_file)
        for batch in batches:
            texts = [model.decode(ids) if ids else "" for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "decoded"])

    return pieces.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded string")


def piece_report(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Encode all documents and decode them again: the number of pieces and checksums of ids and texts."""
    pieces = encode_texts(read_table(spark, data_dir, "documents"), model_path(model_file), decode=True)
    return pieces.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))
