"""Byte-level BPE encoding and decoding from a tokenizer's merge table.

A text is cut into pieces (words with their leading space, numbers, marks,
white space), and each piece is merged on its own. The parts of a short piece
and the merge ranks of neighbouring parts stand in two short lists: find the
lowest rank, join those two parts, look up the two ranks beside them, repeat.
Long pieces take a heap of ranks instead, with the same result.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType

from quarry.llm.tables import map_batches, read_table

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
VOCABULARY = "byte_bpe_50k.json"
#: Pieces above this many bytes are merged with a heap.
SHORT = 128
#: Encoded words that a worker remembers at most.
REMEMBERED = 250_000
_ID = 20
_TOKEN = (1 << _ID) - 1
_NONE = 1 << 62
_RARE_SPACE = re.compile("[\0\t\r\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]").search


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies, as letter -> byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in set(printable))
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Coder:
    """Encodes and decodes text with one byte-level BPE vocabulary (a tokenizer's JSON definition)."""

    def __init__(self, definition: str):
        import regex

        spec = json.loads(definition)
        vocabulary, letters = spec["model"]["vocab"], byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: bytes(letters[c] for c in t) for t, i in vocabulary.items() if t not in self.special}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        self.byte_ids = [0] * 256
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocabulary[letter]
        self.merges = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocabulary[a] << _ID | vocabulary[b]] = rank << _ID | vocabulary[a + b]
        self.pieces = regex.compile(PATTERN).findall
        by_length = sorted(self.special, key=len, reverse=True)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, by_length)) + ")").split if by_length else None
        self.known: dict[str, tuple[int, ...]] = {}

    def merge(self, piece: str) -> tuple[int, ...]:
        """The token ids of one piece."""
        raw = piece.encode()
        parts = [self.byte_ids[b] for b in raw]
        if len(parts) > SHORT:
            return self._merge_long(parts)
        look = self.merges.get
        ranks = [look(a << _ID | b, _NONE) for a, b in zip(parts, parts[1:], strict=False)]
        while ranks:
            lowest = min(ranks)  # a rank, and below it the token that the merge makes
            if lowest == _NONE:
                break
            i = ranks.index(lowest)
            parts[i] = made = lowest & _TOKEN
            del parts[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = look(made << _ID | parts[i + 1], _NONE)
            if i:
                ranks[i - 1] = look(parts[i - 1] << _ID | made, _NONE)
        return tuple(parts)

    def _merge_long(self, parts: list[int]) -> tuple[int, ...]:
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        look = self.merges.get
        heap = [(look(parts[i] << _ID | parts[i + 1], _NONE), i, parts[i], parts[i + 1]) for i in range(n - 1)]
        heapq.heapify(heap)
        while heap:
            lowest, i, a, b = heapq.heappop(heap)
            if lowest == _NONE:
                break
            j = after[i]
            if parts[i] != a or j >= n or parts[j] != b:
                continue  # one of the two has been merged since
            parts[i], parts[j] = lowest & _TOKEN, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
            for x, y in ((before[i], i), (i, k)):
                if x >= 0 and y < n:
                    heapq.heappush(heap, (look(parts[x] << _ID | parts[y], _NONE), x, parts[x], parts[y]))
        return tuple(p for p in parts if p >= 0)

    def _words(self, text: str) -> list[str]:
        """Cut a text where no piece can reach across: before single spaces and around single line feeds."""
        if "  " in text or " \n" in text or "\n " in text or "\n\n" in text or _RARE_SPACE(text):
            return self.pieces(text)
        return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")

    def _learn(self, word: str) -> tuple[int, ...]:
        return tuple(chain.from_iterable(map(self.merge, self.pieces(word))))

    def encode(self, text: str) -> list[int]:
        """The token ids of a text; strings of special tokens become those tokens."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        out: list[int] = []
        for i, part in enumerate(self.cut(text) if self.cut else (text,)):
            if i % 2:
                out.append(self.special[part])
                continue
            words = self._words(part)
            for word in set(words).difference(self.known):
                self.known[word] = self._learn(word)
            out.extend(chain.from_iterable(map(self.known.__getitem__, words)))
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of token ids, special tokens included; broken UTF-8 becomes replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


def definition_of(vocabulary: str | None = None) -> str:
    """The text of a tokenizer file; by default the byte-level one in ``TOKENIZER_DIR``."""
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


def coder_source(spark: SparkSession, vocabulary: str | None = None):
    """A function for tasks that gives the worker's coder.

    The vocabulary (a few MB, whatever the corpus) is broadcast. The coder is
    built once in each Python worker and kept beside the broadcast text.
    """
    shared = spark.sparkContext.broadcast({"definition": definition_of(vocabulary)})

    def coder() -> Coder:
        held = shared.value
        if "coder" not in held:
            held["coder"] = Coder(held["definition"])
        return held["coder"]

    return coder


def encode_documents(docs: DataFrame, vocabulary: str | None = None, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace the text column of ``docs`` by its token ids (array<int>); null text has none.

    All other columns stay. An input column already named ``ids`` is replaced.
    """
    coder = coder_source(docs.sparkSession, vocabulary)
    docs = docs.drop(*({ids} - {text}))

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        at = batch.schema.names.index(text)
        others = [c for i, c in enumerate(batch.columns) if i != at]
        names = [c for c in batch.schema.names if c != text]
        encode = coder().encode
        out = pa.array([np.array(encode(t.as_py() or ""), np.int32) for t in batch.column(at)], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([*others, out], [*names, ids])

    schema = docs.drop(text).schema.add(ids, ArrayType(IntegerType()))
    return map_batches(docs, work, schema)


def encoding_digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Encode every text and decode it again: token count and digests of ids and decoded text.

    One row for each row of ``docs`` (needs doc_id and text; null text is
    empty). ``ids_sha256`` covers the decimal ids joined by commas,
    ``decoded_sha256`` the decoded text in UTF-8.
    """
    coder = coder_source(docs.sparkSession, vocabulary)

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        own, rows = coder(), []
        for text in batch.column("text"):
            ids = own.encode(text.as_py() or "")
            rows.append((len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                         hashlib.sha256(own.decode(ids).encode()).hexdigest()))
        n, coded, decoded = zip(*rows, strict=True)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(coded), pa.array(decoded)],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), work,
                       f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and round-trip digests of every document of the ``documents`` table."""
    return encoding_digests(read_table(spark, folder, "documents"))
