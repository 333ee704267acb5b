"""Find licence statements in texts with ordered signature rules.

A text is reduced to its words in lower case, joined by single spaces, so that
punctuation and line ends cannot hide a statement. Each rule is a regular
expression with a label, a priority and gate words, one of which every match
contains; it runs only on texts with such a word. A match that lies within a match
of higher priority, or within a longer one of the same priority, is dropped.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.license_rules import SIGNATURES, VERSION
from panelcast.llm.tables import id_and_text, read_table

# Phrases that count wherever their words stand consecutively, and their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Bytes outside words become spaces and A-Z becomes a-z; bytes of longer characters belong to words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isdigit() or 97 <= b <= 122 else 32
                    for b in range(256))


@dataclass(frozen=True)
class Rule:
    label: str
    priority: int
    gates: frozenset[str]
    pattern: re.Pattern


@cache
def rules() -> tuple[Rule, ...]:
    """All rules, the highest priority first; rules of one priority keep the order of their table."""
    made, label = [], ""
    for line in SIGNATURES.strip().splitlines():
        if line.startswith("["):
            label = line.strip("[]")
            continue
        priority, gates, pattern = line.split(None, 2)
        made.append(Rule(label, int(priority), frozenset(gates.split(",")),
                         re.compile(rf"(?<![^ ]){pattern.replace('VERSION', VERSION)}(?![^ ])")))
    return tuple(sorted(made, key=lambda rule: -rule.priority))


@cache
def gate_words() -> frozenset[str]:
    return frozenset().union(*(rule.gates for rule in rules()))


def words_of(text: str) -> str:
    """The words of a text in lower case (a-z, digits and all characters beyond ASCII), joined by single spaces."""
    return b" ".join(text.encode().translate(_WORD_BYTES).split()).decode()


def detections(words: str) -> list[tuple[int, int, str, int]]:
    """Matches in ``words`` as (start, end, label, priority), without those inside a stronger match."""
    words = words.replace("licence", "license")
    gates = gate_words().intersection(words.split(" "))
    matches = [(*match.span(), rule.label, rule.priority)
               for rule in rules() if not gates.isdisjoint(rule.gates) for match in rule.pattern.finditer(words)]
    matches.sort(key=lambda match: (-match[3], match[0] - match[1]))
    found = []
    # Matches kept so far that lie in no other: both starts and ends ascend.
    starts: list[int] = []
    ends: list[int] = []
    for match in matches:
        start, end = match[:2]
        at = bisect_right(starts, start)
        if at and ends[at - 1] >= end:
            continue
        found.append(match)
        first = at - (at > 0 and starts[at - 1] == start)
        last = bisect_right(ends, end)
        starts[first:max(first, last)] = [start]
        ends[first:max(first, last)] = [end]
    return found


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence statements of every document, one row each.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    doc_id, n_words, base_starts (word positions of all base phrases, ascending),
    base_labels and labels (both distinct and sorted; labels include the base
    ones), score (0 to 1, how explicit the strongest statement is) and statements
    (label and matched words). Empty and missing texts have no words and no labels.
    Repeated rows and ids are scanned one by one.
    """
    phrases = [(label, re.compile(rf"(?<![^ ]){phrase}(?![^ ])")) for phrase, label in BASE_PHRASES.items()]

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                words = words_of(text)
                base = sorted((m.start(), label) for label, phrase in phrases for m in phrase.finditer(words))
                starts, at, before = [], 0, 0
                for start, _ in base:
                    before += words.count(" ", at, start)
                    at = start
                    starts.append(before)
                found = detections(words)
                base_labels = sorted({label for _, label in base})
                strength = max([priority for *_, priority in found] + [20] * bool(base), default=0)
                rows.append((words.count(" ") + 1 if words else 0, starts, base_labels,
                             sorted({label for _, _, label, _ in found}.union(base_labels)), strength / 40,
                             [{"label": label, "words": words[a:b]} for a, b, label, _ in sorted(found)]))
            columns = list(zip(*rows)) if rows else [()] * 6
            kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.string()), pa.list_(pa.string()), pa.float64(),
                     pa.list_(pa.struct([("label", pa.string()), ("words", pa.string())]))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["doc_id", "n_words", "base_starts", "base_labels", "labels", "score", "statements"])

    return id_and_text(docs).mapInArrow(scan, (
        "doc_id long, n_words long, base_starts array<long>, base_labels array<string>, labels array<string>, "
        "score double, statements array<struct<label: string, words: string>>"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document, with the places of the base phrases."""
    found = scan_licenses(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "n_words", F.size("base_starts").cast("long").alias("n_base"),
        F.array_min("base_starts").alias("first_word"), F.array_max("base_starts").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")
