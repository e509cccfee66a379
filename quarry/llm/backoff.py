"""Scoring texts with a backoff language model over pairs of words.

The model is a weighted automaton. Its states are the words seen in training
(and the start of a text). A word that followed a state has an arc from it;
any other word takes the state's failure arc, whose weight is the probability
mass that the arcs left over, to the word's own frequency. Reading a text from
left to right leads to the state of its latest word, so all steps of a block of
texts are taken at once.

No machine holds the automaton. Texts are read in blocks; each block asks for the
arcs and words that it needs, bringing its own counts along, and the counts of
all blocks meet in shards of the automaton, which answer every block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import read_table, stored
from quarry.llm.words import chunks, find_words, mix

#: Bytes of text in a block, and about as many answers in a shard.
BLOCK_BYTES = 10 << 20
#: Added to every word's count, one more for the unknown word.
ADDED = 0.1
#: Taken off the count of every arc, for words that have none.
DISCOUNT = 0.75

_START, _END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
#: An arc's key holds this many bits of its word's hash, below the number of its state in the block or shard.
_WORD_BITS = np.uint64(38)
_WORDS, _ARCS, _TOTALS = 0, 1, 2
_MESSAGE = "kind int, shard int, block int, states binary, keys binary, counts binary"
_ANSWER = "kind int, shard int, block int, first binary, second binary, tokens long, words long"


def pack(values: np.ndarray) -> bytes:
    """Compress an array byte plane by byte plane, which suits small or similar numbers."""
    import zstandard

    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes, kind: type) -> np.ndarray:
    """The inverse of :func:`pack`."""
    import zstandard

    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).reshape(-1).view(kind)


def _tokens(texts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of all texts, each with an end mark; the token before each; and the texts' bounds."""
    hashes, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for batch in texts.to_batches():
        for part in chunks(batch, "text"):
            words = find_words(part.column("text"))
            hashes.append(words.hashes())
            sizes.append(np.diff(words.first))
    size = np.concatenate(sizes) + 1
    bounds = np.concatenate([[0], np.cumsum(size)])
    tokens = np.full(bounds[-1], _END)
    inner = np.ones(len(tokens), bool)
    inner[bounds[1:] - 1] = False
    tokens[inner] = np.concatenate(hashes)
    before = np.empty_like(tokens)
    before[1:] = tokens[:-1]
    before[bounds[:-1]] = _START
    return tokens, before, bounds


def _arcs(before: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted hashes of all states, and each step's arc: the number of its state, then its word."""
    states, number = np.unique(before, return_inverse=True)
    return states, (number.astype(np.uint64) << _WORD_BITS) | (mix(tokens) >> (np.uint64(64) - _WORD_BITS))


def _cuts(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Where sorted hashes pass from one shard to the next."""
    shard = ((hashes >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)
    return np.searchsorted(shard, np.arange(shards + 1, dtype=np.uint64))


def _steps(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def _ask(shards: int):
    """A block's distinct words and arcs, with their counts in its training texts; a state's arcs stay together."""
    def run(group: pa.Table) -> pa.Table:
        tokens, before, bounds = _tokens(group)
        learn = np.repeat(~group.column("held_out").to_numpy(), np.diff(bounds))
        states, arcs = _arcs(before, tokens)
        rows = []
        for kind, keys in ((_WORDS, tokens), (_ARCS, arcs)):
            unique, at = np.unique(keys, return_inverse=True)
            counts = np.bincount(at[learn], minlength=len(unique)).astype(np.uint32)
            of_states = _cuts(states, shards)
            cuts = _cuts(unique, shards) if kind == _WORDS else np.searchsorted(unique >> _WORD_BITS, of_states)
            for shard in np.flatnonzero(np.diff(cuts)).tolist():
                a, b = cuts[shard], cuts[shard + 1]
                if kind == _WORDS:
                    rows.append((kind, shard, None, _steps(unique[a:b]), pack(counts[a:b])))
                    continue
                c, d = of_states[shard], of_states[shard + 1]
                rows.append((kind, shard, _steps(states[c:d]), _steps(unique[a:b] - (np.uint64(c) << _WORD_BITS)),
                             pack(counts[a:b])))
        kinds, numbers, known, keys, counts = zip(*rows, strict=True)
        block = group.column("block")[0].as_py()
        return pa.table([pa.array(kinds, pa.int32()), pa.array(numbers, pa.int32()), pa.array([block] * len(rows), pa.int32()),
                         pa.array(known, pa.binary()), pa.array(keys), pa.array(counts)],
                        ["kind", "shard", "block", "states", "keys", "counts"])

    return run


def _read_steps(data: pa.Scalar) -> np.ndarray:
    return np.cumsum(unpack(data.as_py(), np.uint64), dtype=np.uint64)


def _answer(group: pa.Table) -> pa.Table:
    """Add up the counts of one shard and answer each block, in the order of its keys."""
    kind, shard = group.column("kind")[0].as_py(), group.column("shard")[0].as_py()
    asked = list(map(_read_steps, group.column("keys")))
    if kind == _ARCS:  # number the states of all blocks together
        states = list(map(_read_steps, group.column("states")))
        every = np.unique(np.concatenate(states))
        below = (np.uint64(1) << _WORD_BITS) - np.uint64(1)
        asked = [(np.searchsorted(every, own)[keys >> _WORD_BITS].astype(np.uint64) << _WORD_BITS) | (keys & below)
                 for own, keys in zip(states, asked, strict=True)]
    counts = np.concatenate([unpack(c.as_py(), np.uint32) for c in group.column("counts")])
    unique, at = np.unique(np.concatenate(asked), return_inverse=True)
    total = np.bincount(at, weights=counts, minlength=len(unique))
    if kind == _WORDS:
        answers = [total.astype(np.uint64)]
    else:
        state = np.cumsum(np.diff(unique >> _WORD_BITS, prepend=unique[:1] >> _WORD_BITS) > 0)
        left = np.bincount(state, weights=total)[state]
        arc = np.maximum(0.0, total - DISCOUNT)
        used = np.bincount(state, weights=arc)[state]
        seen = np.maximum(left, 1.0)
        answers = [(arc / seen).astype(np.float32), np.where(left > 0, 1 - used / seen, 1.0).astype(np.float32)]
    rows, first = [], 0
    for block, keys in zip(group.column("block").to_pylist(), asked, strict=True):
        own = at[first:first + len(keys)]
        parts = [pack(a[own]) for a in answers]
        rows.append((kind, shard, block, parts[0], parts[-1] if kind == _ARCS else None, 0, 0))
        first += len(keys)
    if kind == _WORDS:
        rows.append((_TOTALS, shard, -1, None, None, int(total.sum()), int((total > 0).sum())))
    types = [pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.int64()]
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                    ["kind", "shard", "block", "first", "second", "tokens", "words"])


def _score(train_tokens: int, train_words: int):
    """Walk the texts of a block through the part of the automaton that it asked for."""
    def run(answers: pa.Table, group: pa.Table) -> pa.Table:
        tokens, before, bounds = _tokens(group)
        rows = sorted(answers.to_pylist(), key=lambda r: r["shard"])

        def told(kind: int, column: str, number: type, at: np.ndarray) -> np.ndarray:
            return np.concatenate([unpack(r[column], number) for r in rows if r["kind"] == kind])[at]

        at = np.unique(tokens, return_inverse=True)[1]
        count = told(_WORDS, "first", np.uint64, at).astype(float)
        plain = (count + ADDED) / (train_tokens + ADDED * (train_words + 1))
        at = np.unique(_arcs(before, tokens)[1], return_inverse=True)[1]
        # An arc's own share, and the failure arc's weight times the plain frequency.
        step = told(_ARCS, "first", np.float32, at) + told(_ARCS, "second", np.float32, at).astype(float) * plain
        first = bounds[:-1]
        return pa.table({
            "doc_id": group.column("doc_id"), "held_out": group.column("held_out"), "n_tokens": np.diff(bounds),
            "n_known": np.add.reduceat((count > 0).astype(np.int64), first),
            "train_tokens": np.full(len(first), train_tokens),
            "base_score": np.add.reduceat(np.log10(plain), first), "score": np.add.reduceat(np.log10(step), first)})

    return run


def score_documents(docs: DataFrame) -> DataFrame:
    """Train on nine tenths of the documents and score them all: one row for each row of ``docs``.

    Needs doc_id and text. Documents whose ``crc32(doc_id)`` is divisible by 10
    are held out of training; a null doc_id is not. A null text is empty and
    holds the end mark alone. Scores are log10 probabilities of whole texts:
    ``base_score`` by single words, ``score`` by the model.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    size = docs.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks = max(1, -(-int(size) // BLOCK_BYTES))
    dealt = docs.select("doc_id", "text", held_out.alias("held_out"),
                        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block"))
    asked = dealt.groupBy("block").applyInArrow(_ask(blocks), _MESSAGE)
    answers = stored(asked.groupBy("kind", "shard").applyInArrow(_answer, _ANSWER), "automaton")
    totals = answers.filter(F.col("kind") == _TOTALS).agg(F.sum("tokens"), F.sum("words")).first()
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (answers.filter(F.col("kind") != _TOTALS).groupBy("block").cogroup(dealt.groupBy("block"))
            .applyInArrow(_score(totals[0] or 0, totals[1] or 0),
                          f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                          "base_score double, score double"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document of the ``documents`` table."""
    return score_documents(read_table(spark, folder, "documents"))
