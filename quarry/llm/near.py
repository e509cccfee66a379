"""Near-duplicate documents: MinHash with tensored bands, verified on full shingle sets.

A document's set holds its runs of five words. Two small collections of minimum
hashes are computed for each set, and every pair of one value from each forms a
table key: 2 x 7 hashes give 49 keys. Documents that share a key are candidates.
Each key's documents gather around two of them, its hubs; groups of documents that
resemble a common hub are then compared exactly, whole sets against whole sets.

One hub is any document of the key, the other the one whose minimum hashes are the
most common. Where many pages hold one template, that is a document of little but
the template, which pages with much text of their own would turn away.

Documents that are close to no hub of their keys meet again under the rarest values of
their sketches, which pages of one template hardly share, and all that meet there are
compared exactly. Distances obey the triangle inequality, so a document so close to its hub
that all its near duplicates resemble that hub as well needs no further one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import map_batches, read_table, stored
from quarry.llm.words import chunks, find_words, hash_ranges, inner_windows, mix

SHINGLE = 5
#: Documents are linked from this similarity on, in hundredths of the union.
SIMILAR = 75
#: Values in each of the two collections. Two documents at the threshold share
#: no key with a probability of 2 * 0.25 ** 7, about 1 in 8,000.
HASHES = 7
#: A sketch keeps so many of a set's smallest hashes, and estimates similarity from them.
SKETCH = 64
#: Documents less similar to a hub than this (by estimate) do not join its group. Two linked
#: documents differ by 0.25 at most, so both are well above it if either is linked to the hub.
RELATED = 0.4
#: Whatever is linked to a document this similar to a hub resembles the hub: 1 - (0.35 + 0.25).
SETTLED = 0.65
#: Shingles that one task holds at a time; larger groups are split, and parts compared in pairs.
GROUP_SHINGLES = 6_000_000
#: Most bits of the table by which tasks tell what texts will be compared.
MARKS = 1 << 24

_FACTORS = mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_PAD = np.int32(2**31 - 1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text; with fewer than five words, all of them as one."""
    words = find_words(texts)
    hashes = words.hashes()
    runs, at = inner_windows(words, hashes, SHINGLE)
    cut = np.searchsorted(at, words.first)
    size = np.diff(words.first)
    short = np.flatnonzero((size > 0) & (size < SHINGLE))
    whole = dict(zip(short.tolist(), hash_ranges(hashes, words.first[short], words.first[short + 1]), strict=True))
    return [np.array([whole[i]]) if i in whole else np.unique(runs[cut[i]:cut[i + 1]]) for i in range(len(size))]


def _sketches(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for part in chunks(batch, "text"):
        sets = shingle_sets(part.column("text"))
        sizes = np.array([len(s) for s in sets])
        full = np.flatnonzero(sizes)
        lows = np.zeros((len(sets), 2 * HASHES), np.uint64)
        same = np.zeros((2, len(sets)), np.uint64)
        if len(full):
            flat, at = np.concatenate(sets), (np.cumsum(sizes) - sizes)[full]
            for k, factor in enumerate(_FACTORS):
                lows[full, k] = np.minimum.reduceat(flat * factor + _FACTORS[k - 1], at)
            same[0, full] = np.add.reduceat(mix(flat), at)
            same[1, full] = np.add.reduceat(mix(flat ^ _FACTORS[0]), at)
        lows = lows.view(np.int64)
        small = pa.array([(s[:SKETCH] >> np.uint64(33)).astype(np.int32) for s in sets], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(sizes), pa.array(same[0].view(np.int64)), pa.array(same[1].view(np.int64)),
             pa.array(list(lows[:, :HASHES])), pa.array(list(lows[:, HASHES:])), small],
            ["doc_id", "n_shingles", "same_a", "same_b", "first", "second", "sketch"])


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row, the share of common values among the smallest of both sketches together."""
    both = np.sort(np.hstack([a, b]), axis=1)
    twice = (both[:, 1:] == both[:, :-1]) & (both[:, 1:] < _PAD)
    new = np.hstack([both[:, :1] < _PAD, ~twice & (both[:, 1:] < _PAD)])
    rank = np.cumsum(new, axis=1)
    return (twice & (rank[:, 1:] <= SKETCH)).sum(1) / np.maximum(1, np.minimum(SKETCH, rank[:, -1]))


def _square(column: pa.Array) -> np.ndarray:
    sizes = np.diff(column.offsets.to_numpy())
    out = np.full((len(column), SKETCH), _PAD)
    out[np.arange(SKETCH) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _compare(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    alike = estimated_similarity(_square(batch.column("sketch")), _square(batch.column("hub_sketch")))
    yield batch.select(["hub", "doc", "n"]).append_column("alike", pa.array(alike))


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each ``start`` on, ``size`` of them, one range after another."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


class _RareValues:
    """Finds sets that may be linked: those that share one of their rarest values.

    Linked sets have three quarters of the larger one in common. So if each set's
    values are ordered by how many sets hold them, both have a common one among
    the first quarter. Pages of one template do not, if that quarter is their own.
    """

    def __init__(self, flat: np.ndarray, sizes: np.ndarray):
        spread = np.bincount(flat)
        rank = np.empty(len(spread), np.int64)
        rank[np.argsort(spread, kind="stable")] = np.arange(len(spread))
        owner = np.repeat(np.arange(len(sizes)), sizes)
        ordered = np.sort(owner * len(spread) + rank[flat]) % max(1, len(spread))
        self.taken = sizes // 4 + 1
        rare = ordered[_ranges(np.cumsum(sizes) - sizes, self.taken)]
        self.values, self.first = rare, np.cumsum(self.taken) - self.taken
        self.owners = np.repeat(np.arange(len(sizes)), self.taken)[np.argsort(rare, kind="stable")]
        self.held = np.bincount(rare, minlength=len(spread))
        self.start = np.cumsum(self.held) - self.held

    def candidates(self, i: int, label: np.ndarray) -> np.ndarray:
        """Sets without a label that share a rare value with set ``i``; those with one are forgotten."""
        values = self.values[self.first[i]:self.first[i] + self.taken[i]]
        values = values[self.held[values] > 0]
        size = self.held[values]
        owners = self.owners[_ranges(self.start[values], size)]
        left = label[owners] < 0
        self.held[values] = np.bincount(np.repeat(np.arange(len(values)), size)[left], minlength=len(values))
        self.owners[_ranges(self.start[values], self.held[values])] = owners[left]
        return np.unique(owners[left])


def linked_groups(sets: list[np.ndarray]) -> np.ndarray:
    """For each set the smallest index of those it is linked with, directly or through others.

    Starts from one set, compares it with those not reached yet that share a rare
    value with it, goes on from those it reaches, and so on. Sets once reached are
    not compared with each other, so groups of copies take few comparisons.
    """
    label = np.full(len(sets), -1)
    if not len(sets):
        return label
    sizes = np.array([len(s) for s in sets], np.int64)
    flat = np.unique(np.concatenate(sets), return_inverse=True)[1]
    first = np.cumsum(sizes) - sizes
    rare = _RareValues(flat, sizes)
    marked = np.zeros(len(flat), bool)
    for root in range(len(sets)):
        if label[root] >= 0:
            continue
        label[root] = root
        queue = [root]
        while queue:
            i = queue.pop()
            others = rare.candidates(i, label)
            if not len(others):
                continue
            own = flat[first[i]:first[i] + sizes[i]]
            marked[own] = True
            size = sizes[others]
            common = np.add.reduceat(marked[flat[_ranges(first[others], size)]], np.cumsum(size) - size, dtype=np.int64)
            marked[own] = False
            hit = others[100 * common >= SIMILAR * (sizes[i] + size - common)]
            label[hit] = root
            queue += hit.tolist()
    return label


def _solve(group: pa.Table) -> pa.Table:
    """Links of one group: each document with the first of those it hangs together with."""
    docs = group.column("doc").to_numpy()
    order = np.argsort(docs, kind="stable")
    table = group.take(pa.array(order)).combine_chunks()
    sets = [s for batch in table.to_batches() for part in chunks(batch, "text") for s in shingle_sets(part.column("text"))]
    root, docs = linked_groups(sets), docs[order]
    joined = root != np.arange(len(root))
    return pa.table({"a": docs[joined], "b": docs[root[joined]]})


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id hangs together with: (id, component), for (a, b) links.

    Alternates two steps until nothing changes: every id passes the smallest
    id it knows to its larger neighbours, then to its smaller ones. Steps are
    grouped minima and joins, and each result is written to the shared folder.
    """
    a, b = F.greatest("a", "b"), F.least("a", "b")
    edges = stored(links.select(a.alias("a"), b.alias("b")).filter(F.col("a") != F.col("b")).distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("k"), F.least("a", "low").alias("low"))
        large = (both.join(low, F.col("a") == F.col("k")).filter(F.col("b") > F.col("a"))
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        low = large.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "k")
        small = large.join(low, F.col("a") == F.col("k")).select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        edges = stored(small.select("e.a", "e.b").filter(F.col("a") != F.col("b")).distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = now


def shared_keys(sets: DataFrame) -> DataFrame:
    """The table keys of each document that others may have as well: (doc, common, key).

    A key is a pair of minimum hashes, and two documents have it in common only if they
    share both. So pairs are made of shared hashes alone, which most texts have few of.
    ``common`` adds up the logarithms of the numbers of documents that have the same hashes.
    """
    values = sets.select("doc", F.posexplode(F.concat("first", "second")).alias("i", "x"))
    values = values.select("doc", (F.col("i") < HASHES).alias("is_first"), F.xxhash64("i", "x").alias("value"))
    shared = stored(values.groupBy("value").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1), "shared-values")
    # Whole numbers add up to the same sum in any order.
    weight = F.round(1000 * F.log2("n")).cast("long")
    held = stored(values.join(shared, "value").groupBy("doc").agg(
        F.sum(weight).alias("common"), F.collect_list(F.when(F.col("is_first"), F.col("value"))).alias("first"),
        F.collect_list(F.when(~F.col("is_first"), F.col("value"))).alias("second")), "held-values")
    return (held.select("doc", "common", "second", F.explode("first").alias("x"))
            .select("doc", "common", "x", F.explode("second").alias("y"))
            .select("doc", "common", F.xxhash64("x", "y").alias("key")))


def compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The estimated similarity of distinct (doc, hub) pairs: hub, doc, n (the document's size), alike."""
    of_hub = sets.select(F.col("doc").alias("hub"), F.col("sketch").alias("hub_sketch"))
    own = sets.select("doc", "sketch", F.col("n_shingles").alias("n"))
    return stored(map_batches(pairs.join(own, "doc").join(of_hub, "hub"), _compare,
                              "hub long, doc long, n long, alike double"), "compared")


def rare_values(sets: DataFrame) -> DataFrame:
    """The rarer half of each sketch, as far as others share it: (value, doc), for each of ``sets``.

    Sketches of linked documents have well over half of their values in common.
    """
    values = sets.select("doc", F.size("sketch").alias("size"), F.explode("sketch").alias("value"))
    shared = values.groupBy("value").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    held = values.join(shared, "value").groupBy("doc", "size").agg(F.sort_array(F.collect_list(F.struct("n", "value"))).alias("v"))
    # Values that no other document has are the rarest, and take their places.
    places = F.floor(F.col("size") / 2).cast("int") + 1 - (F.col("size") - F.size("v"))
    return held.filter(places > 0).select("doc", F.explode(F.slice("v", F.lit(1), places)).alias("v")).select("v.value", "doc")


def groups_without_hub(met: DataFrame, sets: DataFrame) -> DataFrame:
    """Groups of documents that are close to none of their keys' hubs: hub (here the group's number), doc, n.

    ``met`` is a result of :func:`compared`. Documents meet if they share a rare value.
    """
    far = met.groupBy("doc").agg(F.max("alike").alias("alike")).filter(F.col("alike") < SETTLED)
    rare = stored(rare_values(sets.join(far, "doc", "left_semi")), "rare-values")
    several = rare.groupBy("value").agg(F.count(F.lit(1)).alias("docs")).filter("docs > 1").select("value")
    return (rare.join(several, "value").join(sets.select("doc", F.col("n_shingles").alias("n")), "doc")
            .select(F.xxhash64("value").alias("hub"), "doc", "n"))


def different_groups(groups: DataFrame) -> DataFrame:
    """One of all groups that hold the same documents, and the number of parts it is cut into: (hub, parts).

    Near duplicates share many keys and rare values, and would be compared again for each.
    """
    members = groups.groupBy("hub").agg(
        F.ceil(F.sum("n") / GROUP_SHINGLES).cast("int").alias("parts"), F.count(F.lit(1)).alias("docs"),
        F.min("doc").alias("first"), F.max("doc").alias("last"), F.bit_xor(F.xxhash64("doc")).alias("all"))
    return (members.filter("docs > 1").groupBy("parts", "docs", "first", "last", "all").agg(F.min("hub").alias("hub"))
            .select("hub", "parts"))


def likely_among(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """All ``rows`` whose ``doc`` is in ``wanted``, and few others, found where they are.

    A join moves every row to find those that match. Here each wanted document sets
    a bit, and all tasks get the bits, of which there are at most ``MARKS``. With very many
    documents most bits are set and more rows pass, so a join has to follow.
    """
    place = F.pmod(F.xxhash64("doc"), F.lit(min(MARKS, 64 + 16 * wanted.count())))
    word, bit = F.shiftright(place, 6), F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    marks = wanted.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    return (rows.join(F.broadcast(marks), word == F.col("_word")).filter(F.col("_bits").bitwiseAND(bit) != 0)
            .select(*rows.columns))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs``.

    Needs an integer doc_id and text; other columns are ignored. Documents are
    linked if their sets have at least 75% of their union in common;
    component_id is the smallest doc_id that links lead to, and that document is
    kept. Equal sets are compared once. Texts without words have no links. A row without
    doc_id is a copy if a document with the same set has one, and kept if not.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = stored(map_batches(
        docs, _sketches, "doc_id long, n_shingles long, same_a long, same_b long, first array<long>, "
        "second array<long>, sketch array<int>"), "sketches")
    equal = ["same_a", "same_b", "n_shingles"]
    sets = stored(found.filter((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()).groupBy(*equal).agg(
        F.min("doc_id").alias("doc"), *(F.min(c).alias(c) for c in ("first", "second", "sketch"))), "distinct-sets")

    keys = shared_keys(sets)
    rank = F.struct(F.xxhash64("doc"), "doc")
    most_common = F.struct("common", F.xxhash64("doc"), "doc")
    hubs = (keys.groupBy("key").agg(F.min(rank)["doc"].alias("any"), F.max(most_common)["doc"].alias("central"),
                                    F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1).select("key", F.explode(F.array_distinct(F.array("any", "central"))).alias("hub")))
    pairs = keys.join(hubs, "key").select("doc", "hub").distinct().filter(F.col("doc") != F.col("hub"))
    met = compared(pairs, sets)
    near = met.filter(F.col("alike") >= RELATED).select("hub", "doc", "n")
    own = sets.select(F.col("doc").alias("hub"), "doc", F.col("n_shingles").alias("n"))
    groups = near.union(own.join(near.select("hub").distinct(), "hub", "left_semi"))
    groups = stored(groups.union(groups_without_hub(met, sets)), "groups")

    # A group that one task cannot hold is dealt to parts, and every two parts meet in a task.
    part = F.pmod(F.xxhash64("doc"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = (groups.join(different_groups(groups), "hub").select("hub", "doc", part.alias("part"), other.alias("other"))
             .select("hub", "doc", F.least("part", "other").alias("part"), F.greatest("part", "other").alias("other")))
    texts = likely_among(docs.select(F.col("doc_id").alias("doc"), "text"), groups)
    links = (dealt.join(texts, "doc").groupBy("hub", "part", "other")
             .applyInArrow(_solve, "a long, b long"))
    of_set = (sets.join(components(links), F.col("doc") == F.col("id"), "left")
              .select(*(F.col(c).alias(f"set_{c}") for c in equal), F.coalesce("component", "doc").alias("root")))
    matches = [F.col(c) == F.col(f"set_{c}") for c in equal]
    return (found.join(of_set, matches, "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("root")).otherwise(F.col("doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document of the ``documents`` table."""
    return near_duplicates(read_table(spark, folder, "documents"))
