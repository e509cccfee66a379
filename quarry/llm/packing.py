"""Packing documents into training sequences, in order and with little padding.

The documents of a range of ids form one stream of tokens. It is cut where
documents or sentences end, and dynamic programming picks the cuts: each sequence
costs its padding, and a cut inside a document or a sentence costs extra. The
cheapest way to reach a break comes from a queue that holds only breaks which can
still be best, so the work grows with the number of breaks.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bpe import PATTERN, Coder, definition_of
from quarry.llm.tables import read_table

LENGTH = 1024
END_ID = 0
#: What a cut costs, in tokens of padding, where a document, a sentence or only a word ends.
DOCUMENT_CUT, SENTENCE_CUT, WORD_CUT = 1, 4, 32
#: A stretch of more tokens than this without the end of a sentence may be cut after each so many.
STRETCH = 64
#: Sequences are chosen for so many tokens at a time; the last one is chosen again with those that follow.
SEGMENT = 1 << 20

_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
                     ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())])


class TextEncoder:
    """Whole texts to token ids with a byte-level vocabulary whose merges come in the order of their ids."""

    def __init__(self, definition: str):
        import tiktoken

        coder = Coder(definition)
        ranks = {raw: i for i, raw in coder.bytes_of.items() if i not in coder.special.values()}
        made = [merge & 0xFFFFF for merge in coder.merges.values()]
        if made != sorted(made):
            raise ValueError("the merges of this vocabulary do not follow the order of its token ids")
        self.library = tiktoken.Encoding("texts", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=coder.special)
        size = max(coder.bytes_of) + 1
        #: Whether a token ends a line, may end a sentence, or starts with white space.
        self.line, self.stop, self.space = np.zeros((3, size), bool)
        for i, raw in coder.bytes_of.items():
            self.line[i], self.stop[i], self.space[i] = raw[-1:] == b"\n", raw[-1:] in b".!?", raw[:1].isspace()

    def encode(self, text: str) -> np.ndarray:
        return self.library.encode_to_numpy(text, allowed_special="all")

    def sentence_ends(self, ids: np.ndarray) -> np.ndarray:
        """Positions after tokens that end a sentence or a line."""
        return np.flatnonzero(self.line[ids[:-1]] | (self.stop[ids[:-1]] & self.space[ids[1:]])) + 1


def breaks(sentence_ends: np.ndarray, document_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places where a stream may be cut, from 0 to its end, and what a cut costs there."""
    at = np.union1d(sentence_ends, np.append(document_ends, 0))
    gaps = np.diff(at)
    more = [np.arange(a + STRETCH, a + gap, STRETCH) for a, gap in zip(at[:-1][gaps > STRETCH], gaps[gaps > STRETCH],
                                                                      strict=True)]
    all_at = np.union1d(at, np.concatenate(more)) if more else at
    cost = np.where(np.isin(all_at, document_ends), DOCUMENT_CUT, np.where(np.isin(all_at, at), SENTENCE_CUT, WORD_CUT))
    return all_at, cost


def choose_cuts(at: np.ndarray, cost: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """The cheapest cuts of a stream, its start and end included.

    ``at`` lists the possible cuts in order, from the start of the stream to its
    end and at most ``length`` apart, ``cost`` what each costs. A sequence of n
    tokens costs ``length - n`` more, unless n is a power of two.
    """
    # Sequences without padding: pairs of breaks that lie a power of two apart.
    unpadded: dict[int, list[int]] = {}
    for power in range(length.bit_length()):
        if 1 << power < length:
            found = np.minimum(np.searchsorted(at, at - (1 << power)), len(at) - 1)
            hits = np.flatnonzero(at[found] == at - (1 << power))
            for j, i in zip(hits.tolist(), found[hits].tolist(), strict=True):
                unpadded.setdefault(j, []).append(i)
    place, price = at.tolist(), cost.tolist()
    total, back = [0] * len(place), [0] * len(place)
    queue: deque[tuple[int, int]] = deque()  # breaks by place, with what is left of their cost once padding is added
    for j in range(1, len(place)):
        end = place[j]
        left = total[j - 1] + place[j - 1]
        while queue and queue[-1][0] > left:
            queue.pop()
        queue.append((left, j - 1))
        while place[queue[0][1]] < end - length:
            queue.popleft()
        best, start = queue[0]
        best += length - end
        for i in unpadded.get(j, ()):
            if total[i] < best:
                best, start = total[i], i
        total[j], back[j] = best + price[j], start
    cuts = [len(place) - 1]
    while cuts[-1]:
        cuts.append(back[cuts[-1]])
    return at[cuts[::-1]]


class _Stream:
    """The documents of one partition that are not yet packed."""

    def __init__(self, encoder: TextEncoder, length: int, first_sequence: int):
        self.encoder, self.length, self.sequence = encoder, length, first_sequence
        self.documents: list[tuple[int | None, np.ndarray, int]] = []  # doc_id, ids left, tokens of the whole document
        self.waiting = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.documents.append((doc_id, ids, len(ids)))
        self.waiting += len(ids)

    def pack(self, last: bool) -> pa.RecordBatch:
        """Pieces of the documents that wait; unless they are the last, those of the last sequence wait on."""
        ids = np.concatenate([d[1] for d in self.documents])
        bounds = np.concatenate([[0], np.cumsum([len(d[1]) for d in self.documents])])
        cuts = choose_cuts(*breaks(self.encoder.sentence_ends(ids), bounds[1:]), self.length)
        if not last:
            cuts = cuts[:-1]
        done = cuts[-1]
        edges = np.union1d(cuts, bounds[bounds <= done])
        piece, size = edges[:-1], np.diff(edges)
        owner = np.searchsorted(bounds, piece, "right") - 1
        within = np.searchsorted(cuts, piece, "right") - 1
        whole = np.array([d[2] for d in self.documents])
        before = whole - np.diff(bounds)  # tokens that earlier sequences took
        data = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(piece), [None, pa.py_buffer(edges * 4), pa.py_buffer(ids.astype("<u4"))])
        out = pa.RecordBatch.from_arrays(
            [pa.array([self.documents[k][0] for k in owner], pa.int64()), pa.array(piece - bounds[owner] + before[owner]),
             pa.array(size), pa.array(whole[owner]), pa.array(self.sequence + within), pa.array(piece - cuts[within]),
             data.cast(pa.binary())], schema=_SCHEMA)
        self.sequence += len(cuts) - 1
        first = int(np.searchsorted(bounds, done, "right")) - 1
        left = self.documents[first:]
        if left:
            left[0] = (left[0][0], left[0][1][done - bounds[first]:], left[0][2])
        self.documents, self.waiting = left, int(bounds[-1] - done)
        return out


def pack_documents(docs: DataFrame, definition: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """Cut all documents into pieces and lay them into sequences of at most ``length`` tokens.

    Needs doc_id (a whole number) and text; a null text is empty. A document's
    tokens are those of its whole text and ``end_id``. Returns a row for each
    piece: ``doc_id``, ``start`` (the document's tokens before it), ``length``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (its place there) and ``ids``
    (little-endian, 32 bits each). Documents follow each other by doc_id, null
    first; rows of one doc_id are documents of their own. Each partition fills
    sequences of its own. Sequences are to be padded to ``length``, unless they
    are a power of two long. An empty table has no pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = shared.value
        if "encoder" not in held:
            held["encoder"] = TextEncoder(held["definition"])
        encode = held["encoder"].encode
        stream = _Stream(held["encoder"], length, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                stream.add(doc_id, np.append(encode(text.as_py() or ""), np.uint32(end_id)))
                if stream.waiting > SEGMENT:
                    yield stream.pack(last=False)
        if stream.waiting:
            yield stream.pack(last=True)

    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return rows.mapInArrow(work, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
                                 "ids binary")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents of the ``documents`` table, with a checksum of each one's ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"), definition_of())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
