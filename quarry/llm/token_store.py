"""A compressed store of token ids with access to single documents.

The store is a table of blocks in ascending document order. A block holds the
compressed ids of consecutive documents one after another, with their doc_ids,
token counts and byte offsets. Each document is compressed alone, so one can be
read without its neighbours; a dictionary shared by all, trained on a sample of
id arrays, makes up for the short inputs. Blocks name their dictionary by hash.
"""

from __future__ import annotations

import hashlib
import os
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bpe import byte_letters, definition_of
from quarry.llm.tables import map_batches, read_table
from quarry.session import new_output_dir

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
#: The dictionary is trained on this many documents, and on this many characters of each.
SAMPLE_DOCUMENTS = 1000
SAMPLE_CHARS = 10_000
DICTIONARY_BYTES = 64 << 10
BLOCK_BYTES = 1 << 20
REMEMBERED = 800_000
LEVEL = 3

_BLOCKS = ("part int, tokens_before long, n_tokens long, dictionary string, first_doc long, last_doc long, "
           "doc_ids array<long>, lengths array<long>, offsets array<long>, frames binary")


def _serial(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, remembering words.

    Such a tokenizer never joins anything across white space, so each distinct
    word is encoded once by the library and the ids of a text are those of its
    words in turn. Ids are kept as little-endian unsigned 32-bit integers.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.letters = {byte: letter for letter, byte in byte_letters().items()}
        self.marks = {m.encode(): _serial(self.tokenizer.encode(m, add_special_tokens=False).ids)
                      for m in ("", ".", ",")}
        self.known: dict[bytes, bytes] = {}
        self.stems: dict[str, bytes] = {}

    def learn(self, words: set[bytes]) -> None:
        """Encode words that are not known yet.

        A plain Latin word is one piece to these tokenizers whatever follows
        it, and its capitals don't count; so it goes straight to the library's
        model, and its forms with a full stop or comma share the result. All
        other words take the library's whole way.
        """
        others, tokenize = [], self.tokenizer.model.tokenize
        for word in words.difference(self.known):
            stem, mark = (word[:-1], word[-1:]) if word[-1:] in (b".", b",") else (word, b"")
            if stem.isalpha():
                piece = stem.lower().decode()
            elif (letters := stem.decode()).isalpha() and max(letters) < "\u0250" and letters.lower().isalpha():
                piece = letters.lower().encode().decode("latin-1").translate(self.letters)
            else:
                others.append(word)
                continue
            ids = self.stems.get(piece)
            if ids is None:
                ids = self.stems[piece] = _serial([t.id for t in tokenize(piece)])
            self.known[word] = ids + self.marks[mark]
        for at in range(0, len(others), 4096):
            part = others[at:at + 4096]
            coded = self.tokenizer.encode_batch([w.decode() for w in part], add_special_tokens=False)
            self.known.update((w, _serial(c.ids)) for w, c in zip(part, coded, strict=True))

    def encode(self, text: bytes) -> bytes:
        if len(self.known) > REMEMBERED:
            self.known.clear()
            self.stems.clear()
        words = text.split()
        self.learn(set(words))
        return b"".join(map(self.known.__getitem__, words))


def train_dictionary(samples: list[bytes]) -> bytes:
    """A compression dictionary from serialized id arrays; too few to train on serve as they are."""
    import zstandard

    samples = [s for s in samples if len(s) >= 8]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[:DICTIONARY_BYTES]


def _dictionary(raw: bytes, compress: bool = False):
    import zstandard

    found = zstandard.ZstdCompressionDict(raw) if raw else None
    if found and compress:
        found.precompute_compress(level=LEVEL)  # else every document would load it anew
    return found


def write_store(docs: DataFrame, path: str, definition: str, end_id: int = END_ID) -> bytes:
    """Encode the whole text of every document and write the store to ``path``.

    Needs doc_id (integer; null comes first) and text (null is empty). Rows
    are dealt by ranges of doc_id and sorted, so blocks follow doc_id order.
    Returns the dictionary, which is also written beside the blocks.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS).collect()
    sample = (docs.filter(F.col("doc_id").isin([r["doc_id"] for r in chosen]) & (F.length("text") > 0))
              .select(F.substring("text", 1, SAMPLE_CHARS).alias("text")).orderBy("doc_id").limit(SAMPLE_DOCUMENTS).collect())
    encoder = WordEncoder(definition)
    raw = train_dictionary([encoder.encode(r["text"].encode()) for r in sample])
    name = hashlib.sha256(raw).hexdigest()
    spark.createDataFrame([(name, raw)], "dictionary string, content binary").coalesce(1).write.parquet(
        f"{path}/dictionary")
    shared = spark.sparkContext.broadcast({"definition": definition, "dictionary": raw})
    end = _serial([end_id])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        held = shared.value
        if "encoder" not in held:
            held["encoder"] = WordEncoder(held["definition"])
        compress = zstandard.ZstdCompressor(level=LEVEL, dict_data=_dictionary(held["dictionary"], True)).compress
        part, before = TaskContext.get().partitionId(), 0
        ids: list[int | None] = []
        lengths: list[int] = []
        offsets: list[int] = [0]
        frames: list[bytes] = []

        def block() -> pa.RecordBatch:
            row = {"part": part, "tokens_before": before, "n_tokens": sum(lengths), "dictionary": name,
                   "first_doc": ids[0], "last_doc": ids[-1], "doc_ids": ids, "lengths": lengths, "offsets": offsets,
                   "frames": b"".join(frames)}
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("part", pa.int32()), ("tokens_before", pa.int64()), ("n_tokens", pa.int64()),
                ("dictionary", pa.string()), ("first_doc", pa.int64()), ("last_doc", pa.int64()),
                ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                ("offsets", pa.list_(pa.int64())), ("frames", pa.binary())]))

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()),
                                    strict=True):
                coded = held["encoder"].encode(text.as_py() or b"") + end
                ids.append(doc_id)
                lengths.append(len(coded) // 4)
                frames.append(compress(coded))
                offsets.append(offsets[-1] + len(frames[-1]))
                if offsets[-1] >= BLOCK_BYTES:
                    yield block()
                    before += sum(lengths)
                    ids, lengths, offsets, frames = [], [], [0], []
        if ids:
            yield block()

    (docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(pack, _BLOCKS)
     .write.parquet(f"{path}/blocks"))
    return raw


def read_store(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The documents of a store: doc_id, start (ids of all documents before it), n_tokens and ids (binary).

    With ``doc_ids`` only blocks whose range holds one of them are read, and
    only those documents are decompressed.
    """
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    kept = {r["dictionary"]: bytes(r["content"]) for r in spark.read.parquet(f"{path}/dictionary").collect()}
    shared = spark.sparkContext.broadcast(kept)
    # One row for each partition that wrote the store, however many documents it has.
    starts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()
    first, total = {}, 0
    for row in sorted(starts, key=lambda r: r["part"]):
        first[row["part"]] = total
        total += row["n"]
    wanted = None if doc_ids is None else set(doc_ids)
    if doc_ids is not None:
        hit = F.lit(False)
        for i in wanted:
            hit = hit | F.lit(i).between(F.col("first_doc"), F.col("last_doc"))
        blocks = blocks.filter(hit)

    def unpack(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        import zstandard

        for row in batch.to_pylist():
            dictionary = shared.value[row["dictionary"]]
            if hashlib.sha256(dictionary).hexdigest() != row["dictionary"]:
                raise ValueError("the store's dictionary has changed since it was written")
            read = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary)).decompress
            start, out = first[row["part"]] + row["tokens_before"], []
            for i, (doc_id, n) in enumerate(zip(row["doc_ids"], row["lengths"], strict=True)):
                if wanted is None or doc_id in wanted:
                    out.append((doc_id, start, n, read(row["frames"][row["offsets"][i]:row["offsets"][i + 1]])))
                start += n
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()),
                                                    strict=True)], ["doc_id", "start", "n_tokens", "ids"])

    return map_batches(blocks, unpack, "doc_id long, start long, n_tokens long, ids binary")


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of the ``documents`` table to a new store and read every document back.

    ``ids_crc32`` is the checksum of a document's ids as little-endian
    unsigned 32-bit integers, its end mark included.
    """
    path = new_output_dir(spark, "token-store")
    definition = definition_of(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    write_store(read_table(spark, folder, "documents"), path, definition)
    return read_store(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
