"""Grouping words that differ by one letter, such as misspellings, around their common form.

Two words one edit apart have nearly the same letter counts: the squared distance
of their count vectors is at most two. So words are dealt into blocks by length and
by how many letters of each letter group they hold; a block and its neighbours are
compared by one matrix product of count vectors, and only pairs within that distance
are checked letter by letter.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import map_batches, stored

LETTERS = "[A-Za-zÀ-ÿ]+"
#: Letters count in the column of their code point modulo this.
COLUMNS = 64
#: Columns are dealt into this many groups, whose letter totals name a block.
GROUPS = 5
#: Larger blocks are cut, and the parts compared pair by pair.
BLOCK_WORDS = 8192
_TILE = 2048
_CELLS = 1 << 22
_WRAP = 4096  # a group's total is kept modulo this, so that all of them fit a long


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of Latin letters in every text, A to Z in lower case."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), 0)).alias("word"))


class _Letters:
    """Code points of a column of words, one word after another."""

    def __init__(self, words: pa.Array):
        self.codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32)
        self.length = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        self.start = np.cumsum(self.length) - self.length

    def counts(self) -> np.ndarray:
        """How many letters each word has in each column."""
        owner = np.repeat(np.arange(len(self.length)), self.length)
        cells = np.bincount(owner * COLUMNS + self.codes % COLUMNS, minlength=len(self.length) * COLUMNS)
        return cells.reshape(-1, COLUMNS)

    def rows(self, at: np.ndarray, width: int) -> np.ndarray:
        return self.codes[self.start[at][:, None] + np.arange(width)]


def _steps() -> np.ndarray:
    """From a word's group totals to those of the blocks that it visits.

    An edit moves one letter between groups or adds one. Of two blocks that
    such a step connects, only one is visited, so each pair meets once.
    """
    unit = np.eye(GROUPS, dtype=np.int64)
    return np.array([0 * unit[0], *(unit[b] - unit[a] for a, b in combinations(range(GROUPS), 2)), *-unit])


def _visits(batch: pa.RecordBatch):
    """The blocks where each word is compared: its own, where it is at home, and its neighbours."""
    words = batch.column("word")
    totals = np.stack([_Letters(words).counts()[:, k::GROUPS].sum(1) for k in range(GROUPS)], 1)
    steps = _steps()
    blocks = ((totals[:, None, :] + steps) % _WRAP) @ (_WRAP ** np.arange(GROUPS, dtype=np.int64))
    taken = pa.array(np.repeat(np.arange(len(words)), len(steps)))
    yield pa.RecordBatch.from_arrays(
        [pa.array(blocks.ravel()), pa.array(np.tile(np.arange(len(steps)) == 0, len(words))),
         words.take(taken), batch.column("n").take(taken)], ["block", "home", "word", "n"])


def _one_edit(a: _Letters, b: _Letters, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Whether words ``i`` of ``a`` become words ``j`` of ``b`` by replacing or inserting one letter."""
    found = np.zeros(len(i), bool)
    extra = b.length[j] - a.length[i]
    for width in np.unique(a.length[i]):
        for more in (0, 1):
            chosen = np.flatnonzero((a.length[i] == width) & (extra == more))
            step = max(1, _CELLS // int(width + 1))
            for at in (chosen[k:k + step] for k in range(0, len(chosen), step)):
                short, long = a.rows(i[at], width), b.rows(j[at], width + more)
                if not more:
                    found[at] = (short != long).sum(1) == 1
                    continue
                head = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(1)
                tail = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(1)
                found[at] = head + tail >= width
    return found


_PAIRS = pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())])


def _near_pairs(table: pa.Table) -> pa.Table:
    """Words one edit apart, in both directions: those at home in a block against all that visit it."""
    home = table.column("home").combine_chunks()
    own, others = table.filter(home).combine_chunks(), table.filter(pc.invert(home)).combine_chunks()
    out = []
    if own.num_rows and others.num_rows:
        a, b = (_Letters(t.column("word").combine_chunks()) for t in (own, others))
        left, right = (x.counts().astype(np.float32) for x in (a, b))
        # With squared lengths as further columns, the product gives negative squared distances.
        one = np.ones((1, 1), np.float32)
        left = np.hstack([2 * left, -(left ** 2).sum(1, keepdims=True), np.repeat(one, len(left), 0)])
        right = np.hstack([right, np.repeat(one, len(right), 0), -(right ** 2).sum(1, keepdims=True)]).T
        for x in range(0, own.num_rows, _TILE):
            for y in range(0, others.num_rows, _TILE):
                i, j = np.nonzero(left[x:x + _TILE] @ right[:, y:y + _TILE] >= -2)
                i, j = i + x, j + y
                kept = _one_edit(a, b, i, j)
                first, second = own.take(pa.array(i[kept])), others.take(pa.array(j[kept]))
                # Two words of one block meet twice, both being at home and visiting.
                once = pc.or_(pc.invert(second.column("local")), pc.less(first.column("word"), second.column("word")))
                first, second = first.filter(once), second.filter(once)
                for p, q in ((first, second), (second, first)):
                    out.append(pa.table([p.column("word"), q.column("word"), q.column("n")], schema=_PAIRS))
    return pa.concat_tables(out) if out else _PAIRS.empty_table()


def near_words(counts: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter.

    Needs distinct ``word`` and ``n``; gives ``word, near, near_n`` in both directions.
    """
    visits = map_batches(counts.select("word", "n"), _visits, "block long, home boolean, word string, n long")
    # How many words a block is home to, and how many visit it, follows from one row a block.
    sizes = (visits.groupBy("block").agg(F.count_if("home").alias("own"), F.count(F.lit(1)).alias("all"))
             .filter("own > 0").select(
                 "block", F.ceil(F.col("own") / block_words).cast("int").alias("own_parts"),
                 F.ceil(F.col("all") / block_words).cast("int").alias("all_parts")))
    met = visits.join(sizes, "block")
    part = F.xxhash64("word")

    def side(rows: DataFrame, home: bool, mine: str, theirs: str) -> DataFrame:
        own = F.pmod(part, F.col(f"{mine}_parts")).cast("int").alias(mine)
        return (rows.select("block", "word", "n", F.col("home").alias("local"), F.lit(home).alias("home"), own,
                            F.explode(F.sequence(F.lit(0), F.col(f"{theirs}_parts") - 1)).alias(theirs))
                .select("block", "own", "all", "home", "local", "word", "n"))

    both = side(met.filter("home"), True, "own", "all").union(side(met, False, "all", "own"))
    return both.groupBy("block", "own", "all").applyInArrow(_near_pairs, "word string, near string, near_n long")


def group_variants(words: DataFrame, at_least: int = 3, shortest: int = 5) -> DataFrame:
    """Every word with the form that it is likely a variant of, and the root of its chain of forms.

    ``words`` has a row for each occurrence of a ``word``; other columns and
    null words don't count. Words with fewer than ``at_least`` occurrences or
    ``shortest`` code points are left out. Two words are near if one inserted,
    deleted or replaced letter turns one into the other. A word's ``form`` is
    its most frequent near word (of several, the first in code-point order) if
    that is at least twice as frequent, else null. ``root`` is the last form
    that following forms leads to, the word itself if it has none. ``n``,
    ``n_near`` and ``form_n`` count its occurrences, its near words and its
    form's occurrences. No words give no rows.
    """
    counts = stored(words.filter(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                    .filter(F.col("n") >= at_least), "word-counts")
    best = near_words(counts).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    good = -F.col("best.order") >= 2 * F.col("n")
    formed = stored(counts.join(best, "word", "left").select(
        "word", F.when(good, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(good, -F.col("best.order")).alias("form_n")), "word-forms")
    # Frequencies double from form to form, which bounds a chain; each join doubles the way that is covered.
    roots = formed.select("word", F.coalesce("form", "word").alias("root"))
    longest = (formed.agg(F.max("n")).first()[0] or 1).bit_length()
    while longest > 1:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root").select("word", F.col("further").alias("root")), "word-roots")
        longest = (longest + 1) // 2
    return formed.join(roots, "word").select("word", "form", "root", "n", "n_near", "form_n")
