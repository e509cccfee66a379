"""Jobs over the Spanish abstract corpus and other line files.

The corpus is the literal of every ``"..."@es .`` triple in ``abstract_triples``.
Word jobs count lower-cased letter runs; sequence jobs treat all abstracts,
in ``line_no`` order, as one word sequence whose n-grams cross abstract
boundaries. Each job takes the folder of tables and returns its result; jobs
that publish files also take an output folder (a fresh one under the shared
work folder by default).

The ``*_SQL`` constants state each result in DuckDB SQL over the same tables
(registered as views under their names); the tests compare against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import ingest, ordering
from quarry.operators import text as tx
from quarry.plans.common import output_dir, table
from quarry.sources.files import publish, read_lines, read_numbered_lines, write_delimited, write_lines

TOP_K = 10


def triple_lines(spark: SparkSession, folder: str, lines_path: str | None = None) -> DataFrame:
    """The triple lines: the ``abstract_triples`` table, or a plain or gzipped line file.

    A line file is numbered in file order.
    """
    if lines_path is None:
        return table(spark, folder, "abstract_triples")
    return read_numbered_lines(spark, lines_path)


def spanish_abstracts(spark: SparkSession, folder: str, lines_path: str | None = None) -> DataFrame:
    return ingest.extract_abstracts(triple_lines(spark, folder, lines_path))


def corpus_sequence(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The corpus as a stored word sequence (``line_no, tokens, size, start``).

    Stored once as a table so the n-gram jobs that read it several times
    neither recompute the extraction nor the running offsets.
    """
    seq = tx.corpus_words(spanish_abstracts(spark, folder), "abstract", "line_no")
    return publish(seq, f"{output_dir(spark, 'corpus_sequence', out)}/sequence")


# --- word counts --------------------------------------------------------------

def extract_abstracts(spark: SparkSession, folder: str, out: str | None = None, gzip: bool = False,
                      lines_path: str | None = None) -> DataFrame:
    """Spanish abstract literals, one row per qualifying line, also written as a (gzipped) line file.

    Reads the triple table, or ``lines_path`` (a plain or gzipped line file) when given.
    """
    out = output_dir(spark, "extract_abstracts", out)
    res = publish(spanish_abstracts(spark, folder, lines_path), f"{out}/table")
    write_lines(res.orderBy("line_no"), f"{out}/abstracts", col="abstract", gzip=gzip)
    return res


def word_count(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Word counts of the corpus, also written as ``word<TAB>count``."""
    out = output_dir(spark, "word_count", out)
    res = publish(tx.word_count(spanish_abstracts(spark, folder), "abstract"), f"{out}/table")
    write_delimited(res, f"{out}/counts")
    return res


def top_words(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` most frequent words: ``rank, word, count``."""
    return tx.top_counts(tx.word_count(spanish_abstracts(spark, folder), "abstract"), "word", k)


def sorted_word_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every word numbered by count descending, ties by word; written as one ordered TSV."""
    out = output_dir(spark, "sorted_word_counts", out)
    counts = tx.word_count(spanish_abstracts(spark, folder), "abstract")
    res = ordering.sort_counts(counts, "word").select("position", "word", "count")
    write_delimited(res, f"{out}/sorted")
    return res


def word_count_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Word counts as ``%010d<TAB>word`` lines, also written as a text file."""
    out = output_dir(spark, "word_count_lines", out)
    counts = tx.word_count(spanish_abstracts(spark, folder), "abstract")
    res = publish(ordering.sortable_counts(counts, "word"), f"{out}/table")
    write_lines(res, f"{out}/lines", col="line")
    return res


def token_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Total and distinct words, bigrams and trigrams of the corpus sequence."""
    return tx.token_stats(corpus_sequence(spark, folder))


def merge_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Abstract word counts plus tweet word counts, summed per word."""
    from quarry.plans.tweets import tweet_word_count

    abstracts = tx.word_count(spanish_abstracts(spark, folder), "abstract")
    return tx.merge_counts(abstracts, tweet_word_count(spark, folder))


def approx_distinct_words(spark: SparkSession, folder: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog estimate of the number of distinct words."""
    return tx.approx_distinct(tx.tokenize(spanish_abstracts(spark, folder), "abstract"), "word", rsd)


def approx_top_words(spark: SparkSession, folder: str, phi: float = 0.01, error: float = 0.001) -> DataFrame:
    """Words with at least ``phi`` of all occurrences, counted by a bounded-memory sketch."""
    words = tx.tokenize(spanish_abstracts(spark, folder), "abstract")
    return tx.frequent_items(words, "word", phi=phi, error=error, out="word")


# --- n-grams ------------------------------------------------------------------

def ngram_count_within_abstracts(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """N-gram counts where n-grams stay inside one abstract."""
    return tx.ngram_count_within(spanish_abstracts(spark, folder), "abstract", n)


def ngram_extraction(spark: SparkSession, folder: str, n: int = 2, out: str | None = None) -> DataFrame:
    """Every n-gram of the corpus sequence with its position, written as a line file in corpus order."""
    out = output_dir(spark, "ngram_extraction", out)
    grams = tx.sequence_ngrams(corpus_sequence(spark, folder, out), n)
    res = publish(grams, f"{out}/table")
    write_lines(res.orderBy("pos"), f"{out}/ngrams", col="ngram")
    return res


def ngram_count_top(spark: SparkSession, folder: str, n: int = 3, k: int = TOP_K) -> DataFrame:
    """The ``k`` most frequent n-grams of the corpus sequence."""
    grams = tx.sequence_ngrams(corpus_sequence(spark, folder), n)
    return tx.top_counts(tx.count_values(grams, "ngram"), "ngram", k)


def approx_distinct_trigrams(spark: SparkSession, folder: str, n: int = 3, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog estimate of the number of distinct n-grams of the corpus sequence."""
    return tx.approx_distinct(tx.sequence_ngrams(corpus_sequence(spark, folder), n), "ngram", rsd)


def ngram_sorted_run_counts(spark: SparkSession, folder: str, n: int = 3, out: str | None = None,
                            write_sorted: bool = True) -> DataFrame:
    """The extract, sort, count and reverse-sort chain, each stage written as a file.

    The counted lines ``%010d<TAB>ngram`` are numbered in descending text
    order, so the most frequent come first. Counting is a hash aggregation,
    not a pass over the sorted file. Each stage reads the file of an earlier
    one; those that only serve the next stages are gzipped.
    """
    out = output_dir(spark, "ngram_sorted_run_counts", out)
    sequence = corpus_sequence(spark, folder, out)
    write_lines(tx.sequence_ngrams(sequence, n).orderBy("pos"), f"{out}/ngrams", col="ngram", gzip=True)
    grams = read_lines(spark, f"{out}/ngrams").withColumnRenamed("line", "ngram")
    if write_sorted:
        write_lines(grams.orderBy("ngram"), f"{out}/sorted", col="ngram", gzip=True)
    counts = tx.count_values(grams, "ngram")
    write_lines(ordering.sortable_counts(counts, "ngram"), f"{out}/counted", col="line", gzip=True)
    counted = read_lines(spark, f"{out}/counted")
    res = ordering.sort_lines(counted, "line", reverse=True).select("position", "line")
    write_lines(res, f"{out}/reverse_sorted", col="line")
    return res


# --- line files ---------------------------------------------------------------

def sort_lines(spark: SparkSession, folder: str, out: str | None = None, lines_path: str | None = None) -> DataFrame:
    """All lines of the triple file (or of ``lines_path``) sorted ascending by code point, written as one ordered file."""
    out = output_dir(spark, "sort_lines", out)
    lines = triple_lines(spark, folder, lines_path)
    res = ordering.sort_lines(lines, "line", tie="line_no").select("position", "line")
    write_lines(res, f"{out}/sorted", col="line")
    return res


def sort_lines_reverse_preview(spark: SparkSession, folder: str, k: int = 20, lines_path: str | None = None) -> DataFrame:
    """The first ``k`` lines of the triple file (or of ``lines_path``) in descending code-point order."""
    lines = triple_lines(spark, folder, lines_path).select("line")
    return ordering.sort_lines(lines, "line", reverse=True, k=k).select("position", "line")


def head_lines(spark: SparkSession, folder: str, k: int | None = 300) -> DataFrame:
    """The first ``k`` lines of the raw credit list in file order."""
    return ordering.head(table(spark, folder, "credit_list_lines").select("line_no", "line"), k, "line_no")


def space_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Single-space token counts over the article lines, empty tokens included."""
    return tx.space_word_count(table(spark, folder, "article_lines"), "line", keep_trailing=True)


def space_word_count_java(spark: SparkSession, folder: str) -> DataFrame:
    """Single-space token counts with trailing empty tokens dropped."""
    return tx.space_word_count(table(spark, folder, "article_lines"), "line", keep_trailing=False)


# --- reference SQL (DuckDB) -----------------------------------------------------

SPANISH_ABSTRACTS_SQL = """
SELECT line_no, replace(substring(rest, 1, instr(rest, '"@es .') - 1), '\\"', '"') AS abstract
FROM (SELECT line_no, instr(line, ' "') AS o, substring(line, instr(line, ' "') + 2) AS rest
      FROM abstract_triples) t
WHERE o > 0 AND instr(rest, '"@es .') > 0
"""

CORPUS_WORDS_SQL = f"""
SELECT line_no, i, lower(arr[i]) AS word
FROM (SELECT line_no, arr, unnest(range(1, len(arr) + 1)) AS i
      FROM (SELECT line_no, regexp_extract_all(abstract, '\\p{{L}}+') AS arr FROM ({SPANISH_ABSTRACTS_SQL}) a) b) c
"""

EXTRACT_ABSTRACTS_SQL = SPANISH_ABSTRACTS_SQL

WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM ({CORPUS_WORDS_SQL}) w GROUP BY word"

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({WORD_COUNT_SQL}) c ORDER BY count DESC, word LIMIT 10
"""

SORTED_WORD_COUNTS_SQL = f"""
SELECT row_number() OVER (ORDER BY count DESC, word) AS position, word, count FROM ({WORD_COUNT_SQL}) c
"""

WORD_COUNT_LINES_SQL = f"SELECT printf('%010d\t%s', count, word) AS line FROM ({WORD_COUNT_SQL}) c"

CORPUS_SEQUENCE_SQL = f"SELECT row_number() OVER (ORDER BY line_no, i) AS pos, word FROM ({CORPUS_WORDS_SQL}) w"


def sequence_ngrams_sql(n: int) -> str:
    """SQL for every n-gram of the corpus sequence: ``pos, ngram``."""
    parts = " || ' ' || ".join(["word"] + [f"lead(word, {j}) OVER (ORDER BY pos)" for j in range(1, n)])
    last = f"lead(word, {n - 1}) OVER (ORDER BY pos)" if n > 1 else "word"
    return f"SELECT pos, ngram FROM (SELECT pos, {parts} AS ngram, {last} AS last FROM ({CORPUS_SEQUENCE_SQL}) s) t WHERE last IS NOT NULL"


BIGRAM_SEQUENCE_SQL = sequence_ngrams_sql(2)
TRIGRAM_SEQUENCE_SQL = sequence_ngrams_sql(3)

TOKEN_STATS_SQL = " UNION ALL ".join(
    f"SELECT CAST({n} AS INTEGER) AS n, count(*) AS total, count(DISTINCT ngram) AS distinct FROM ({sequence_ngrams_sql(n)}) g"
    for n in (1, 2, 3))

NGRAM_EXTRACTION_SQL = BIGRAM_SEQUENCE_SQL

NGRAM_COUNT_TOP_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, ngram) AS INTEGER) AS rank, ngram, count
FROM (SELECT ngram, count(*) AS count FROM ({TRIGRAM_SEQUENCE_SQL}) g GROUP BY ngram) c
ORDER BY count DESC, ngram LIMIT 10
"""

NGRAM_SORTED_RUN_COUNTS_SQL = f"""
SELECT row_number() OVER (ORDER BY line DESC) AS position, line
FROM (SELECT printf('%010d\t%s', count(*), ngram) AS line FROM ({TRIGRAM_SEQUENCE_SQL}) g GROUP BY ngram) c
"""

NGRAM_COUNT_WITHIN_ABSTRACTS_SQL = f"""
SELECT ngram, count(*) AS count FROM (
  SELECT word || ' ' || lead(word) OVER (PARTITION BY line_no ORDER BY i) AS ngram FROM ({CORPUS_WORDS_SQL}) w) t
WHERE ngram IS NOT NULL GROUP BY ngram
"""

SORT_LINES_SQL = "SELECT row_number() OVER (ORDER BY line, line_no) AS position, line FROM abstract_triples"

SORT_LINES_REVERSE_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY line DESC) AS INTEGER) AS position, line
FROM (SELECT line FROM abstract_triples ORDER BY line DESC LIMIT 20) t
"""

HEAD_LINES_SQL = "SELECT line_no, line FROM credit_list_lines ORDER BY line_no LIMIT 300"

SPACE_WORD_COUNT_SQL = """
SELECT token, count(*) AS count FROM (SELECT unnest(string_split(line, ' ')) AS token FROM article_lines) t
GROUP BY token
"""

SPACE_WORD_COUNT_JAVA_SQL = """
SELECT token, count(*) AS count FROM (
  SELECT unnest(CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(line, ' '), ' ') END) AS token FROM article_lines) t
GROUP BY token
"""


def _merge_counts_sql() -> str:
    from quarry.plans.tweets import TWEET_WORD_COUNT_SQL

    return f"""
SELECT word, CAST(sum(count) AS BIGINT) AS count FROM (
  SELECT word, count FROM ({WORD_COUNT_SQL}) a UNION ALL SELECT word, count FROM ({TWEET_WORD_COUNT_SQL}) b) u
WHERE word IS NOT NULL AND count IS NOT NULL GROUP BY word
"""


MERGE_COUNTS_SQL = _merge_counts_sql()
