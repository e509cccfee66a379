"""Jobs over the link graph and the article file: vertices, PageRank, rank
ordering, document preparation, the search index and searches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import graph as gr
from quarry.operators import related as rel
from quarry.operators import search as se
from quarry.operators.impacts import ImpactIndex, posting_impacts
from quarry.plans.common import output_dir, table
from quarry.sources.files import publish, publish_next, read_current, read_edges, write_delimited

# Searches run by the registered search jobs. The last one has no terms and
# therefore returns nothing.
DEFAULT_QUERIES = ("chile", "tierra alta", "río de la plata", "sa tol vebro", "álbum 2008", "!!")


def _edges(spark, folder):
    return table(spark, folder, "wiki_links")


# --- graph ----------------------------------------------------------------------

def graph_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Every vertex of the link graph with out-degree and dangling flag."""
    return gr.graph_vertices(_edges(spark, folder))


def pagerank(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Ten-update PageRank of the link graph; also written as ``id<TAB>rank``."""
    out = output_dir(spark, "pagerank", out)
    res = publish(gr.pagerank(_edges(spark, folder)), f"{out}/table")
    write_delimited(res, f"{out}/ranks")
    return res


def sort_by_rank(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """All vertices numbered by PageRank descending; written as one ordered TSV."""
    out = output_dir(spark, "sort_by_rank", out)
    res = gr.sort_by_rank(gr.pagerank(_edges(spark, folder))).select("position", "id", "rank")
    write_delimited(res, f"{out}/sorted")
    return res


def pagerank_top_pages(spark: SparkSession, folder: str, out: str | None = None, k: int = 10) -> DataFrame:
    """Edges written as TSV and read back strictly, ranked, ranks written, sorted and cut to the top ``k``."""
    out = output_dir(spark, "pagerank_top_pages", out)
    write_delimited(_edges(spark, folder).select("src", "dst"), f"{out}/edges")
    ranks = publish(gr.pagerank(read_edges(spark, f"{out}/edges", strict=True)), f"{out}/ranks_table")
    write_delimited(ranks, f"{out}/ranks")
    write_delimited(gr.sort_by_rank(ranks).select("id", "rank"), f"{out}/sorted")
    return gr.top_ranked(ranks, k)


def pagerank_until_converged(spark: SparkSession, folder: str, tolerance: float = 1e-10,
                             max_iterations: int = 200) -> DataFrame:
    """PageRank repeated until the L1 change drops below ``tolerance`` (or ``max_iterations``)."""
    return gr.pagerank(_edges(spark, folder), tolerance=tolerance, max_iterations=max_iterations)


def related_pages(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For every page, the ``k`` pages most often linked from the same places, as a 'see also' list."""
    return rel.related_pages(_edges(spark, folder), k)


# --- documents and search ---------------------------------------------------------

def _lines(spark, folder):
    return table(spark, folder, "article_lines")


def prepare_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Article lines as documents with url, title, optional abstract and modification time."""
    return se.prepare_documents(_lines(spark, folder))


def _documents(spark, folder):
    return se.upsert(se.prepare_documents(_lines(spark, folder)).drop("modified"))


def article_upsert(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Documents keyed by url, merged into the table that earlier runs left in ``out``; the newest line wins."""
    out = output_dir(spark, "article_upsert", out)
    docs = se.prepare_documents(_lines(spark, folder)).select("url", "title", "abstract", "line_no")
    return publish_next(se.upsert(docs, read_current(spark, f"{out}/documents")), f"{out}/documents")


def build_index(spark: SparkSession, folder: str, out: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Write postings (partitioned by field, sorted by term) and field statistics; return (postings, stats, docs)."""
    out = output_dir(spark, "search_index", out)
    docs = publish(_documents(spark, folder), f"{out}/documents")
    postings = se.build_index(docs)
    (postings.repartitionByRange("field", "term").sortWithinPartitions("field", "term")
     .write.mode("overwrite").partitionBy("field").parquet(f"{out}/postings"))
    stats = publish(se.index_stats(docs), f"{out}/stats")
    return spark.read.parquet(f"{out}/postings"), stats, docs


def build_search_index(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per-field postings of the article documents: field, term, url, tf, dl."""
    postings, _, _ = build_index(spark, folder, out)
    return postings.select("field", "term", "url", "tf", "dl")


def index_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-field document counts and mean field lengths."""
    return se.index_stats(_documents(spark, folder))


def open_index(spark: SparkSession, folder: str, index: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Postings, statistics and documents of the index that :func:`build_index` stored in ``index``.

    Without ``index`` a new one is built from the article lines.
    """
    if index is None:
        return build_index(spark, folder)
    return tuple(spark.read.parquet(f"{index.rstrip('/')}/{part}") for part in ("postings", "stats", "documents"))


def search(spark: SparkSession, folder: str, queries=DEFAULT_QUERIES, k: int = 10, index: str | None = None) -> DataFrame:
    """The ``k`` best documents per query by field-weighted BM25, from a stored ``index`` if one is named."""
    postings, stats, docs = open_index(spark, folder, index)
    return se.search(postings, stats, docs, se.query_table(spark, queries), k=k)


def explain_search(spark: SparkSession, folder: str, queries=DEFAULT_QUERIES, index: str | None = None) -> DataFrame:
    """Score parts of every match by field and query term."""
    postings, stats, _ = open_index(spark, folder, index)
    return se.explain_search(postings, stats, se.query_table(spark, queries))


def build_ranked_index(spark: SparkSession, folder: str, out: str | None = None, weight: float = 1.0,
                       index: str | None = None, ranks: str | None = None) -> str:
    """Store postings by what they add to a score that a page's PageRank lifts, for :func:`search_with_rank`.

    ``index`` names a stored index and ``ranks`` a stored result of
    :func:`pagerank`; what is not named is computed. Returns the folder.
    """
    out = output_dir(spark, "ranked_index", out)
    postings, stats, _ = open_index(spark, folder, index)
    table = publish(spark.read.parquet(ranks) if ranks else gr.pagerank(_edges(spark, folder)), f"{out}/ranks")
    lift = 1.0 + weight * F.log(1.0 + table.count() * F.col("rank"))
    ImpactIndex.write(posting_impacts(postings, stats, table.select(F.col("id").alias("url"), lift.alias("lift"))), out)
    return out


def search_with_rank(spark: SparkSession, folder: str, queries=DEFAULT_QUERIES, weight: float = 1.0,
                     k: int = 10, ranked_index: str | None = None) -> DataFrame:
    """Search whose ordering lifts pages with a high PageRank, applied before the top-``k`` cut.

    Reads only postings that can still reach the best ``k``. ``ranked_index``
    names a folder that :func:`build_ranked_index` filled, with its own
    ``weight``; without it, one is built.
    """
    path = ranked_index or build_ranked_index(spark, folder, weight=weight)
    searches = se.query_table(spark, queries)
    top = ImpactIndex(spark, path).for_searches(searches).best(searches, k)
    ranks = spark.read.parquet(f"{path}/ranks").select(F.col("id").alias("url"), F.col("rank").alias("pagerank"))
    return top.join(ranks, "url", "left").select(
        "query", F.col("position").cast("int"), "url", "score", F.coalesce("pagerank", F.lit(0.0)).alias("pagerank"),
        F.col("impact").alias("rank_score"))


# --- reference SQL (DuckDB) -----------------------------------------------------

def graph_vertices_sql(edges: str = "wiki_links") -> str:
    """Vertices with out-degree and dangling flag of the edge relation ``edges`` (a view or subquery)."""
    return f"""
SELECT id, CAST(sum(o) AS BIGINT) AS out_degree, sum(o) = 0 AS dangling
FROM (SELECT src AS id, 1 AS o FROM {edges} UNION ALL SELECT dst AS id, 0 AS o FROM {edges}) e GROUP BY id
"""


GRAPH_VERTICES_SQL = graph_vertices_sql()


def pagerank_sql(iterations: int = 10, damping: float = 0.85, edges: str = "wiki_links") -> str:
    """PageRank of the edge relation ``edges`` as unrolled CTEs: one per update."""
    d = repr(damping)
    ctes = [f"el AS (SELECT src, dst FROM {edges})", f"v AS ({graph_vertices_sql('el')})",
            "n AS (SELECT count(*) AS n FROM v)",
            "r0 AS (SELECT id, dangling, 1.0 / (SELECT n FROM n) AS rank FROM v)"]
    for i in range(1, iterations + 1):
        p = f"r{i - 1}"
        ctes.append(f"""r{i} AS (
  SELECT v.id, v.dangling,
         {d} * coalesce(c.c, 0.0)
         + ((1 - {d}) * (SELECT coalesce(sum(rank), 0) FROM {p} WHERE NOT dangling)
            + (SELECT coalesce(sum(rank), 0) FROM {p} WHERE dangling)) / (SELECT n FROM n) AS rank
  FROM v LEFT JOIN (
    SELECT e.dst AS id, sum({p}.rank / v.out_degree) AS c
    FROM el e JOIN {p} ON e.src = {p}.id JOIN v ON v.id = e.src GROUP BY e.dst) c ON c.id = v.id)""")
    return "WITH " + ",\n".join(ctes) + f"\nSELECT id, rank FROM r{iterations}"


PAGERANK_SQL = pagerank_sql()

SORT_BY_RANK_SQL = f"""
SELECT row_number() OVER (ORDER BY CAST(printf('%.11e', rank) AS DOUBLE) DESC, id) AS position, id, rank
FROM ({PAGERANK_SQL}) r
"""

PAGERANK_TOP_PAGES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rank DESC, id) AS INTEGER) AS position, id, rank
FROM (SELECT id, CAST(printf('%.11e', rank) AS DOUBLE) AS rank FROM ({PAGERANK_SQL}) r
      ORDER BY rank DESC, id LIMIT 10) t
"""

RELATED_PAGES_SQL = """
WITH l AS (SELECT DISTINCT dst AS page, src FROM wiki_links WHERE src <> dst),
n AS (SELECT page, count(*) AS n FROM l GROUP BY page),
c AS (SELECT a.page, b.page AS related, count(*) AS common FROM l a JOIN l b ON a.src = b.src AND a.page <> b.page GROUP BY 1, 2),
s AS (SELECT c.*, common / (x.n + y.n - common) AS similarity FROM c JOIN n x ON x.page = c.page JOIN n y ON y.page = c.related)
SELECT page, CAST(rank AS INTEGER) AS rank, related, common, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY page ORDER BY similarity DESC, related) AS rank FROM s) r WHERE rank <= 10
"""

_DOCS_SQL = """
SELECT line_no, parts[1] AS url, parts[2] AS title, CASE WHEN len(parts) >= 3 THEN parts[3] END AS abstract
FROM (SELECT line_no, string_split(t, chr(9)) AS parts FROM (
        SELECT line_no, regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS t FROM article_lines) a
      WHERE t <> '') b
WHERE len(parts) >= 2
"""

PREPARE_DOCUMENTS_SQL = f"SELECT *, TIMESTAMP '2024-01-01 00:00:00' AS modified FROM ({_DOCS_SQL}) d"

ARTICLE_UPSERT_SQL = f"""
SELECT url, arg_max_null(title, line_no) AS title, arg_max_null(abstract, line_no) AS abstract, max(line_no) AS line_no
FROM ({_DOCS_SQL}) d GROUP BY url
"""

_FIELD_TERMS_SQL = f"""
SELECT url, field, terms, len(terms) AS dl FROM (
  SELECT url, 'title' AS field, list_transform(regexp_extract_all(title, '[\\p{{L}}\\p{{N}}]+'), lambda x: lower(x)) AS terms
  FROM ({ARTICLE_UPSERT_SQL}) u WHERE title IS NOT NULL
  UNION ALL
  SELECT url, 'abstract' AS field, list_transform(regexp_extract_all(abstract, '[\\p{{L}}\\p{{N}}]+'), lambda x: lower(x))
  FROM ({ARTICLE_UPSERT_SQL}) u WHERE abstract IS NOT NULL) f
WHERE len(terms) > 0
"""

BUILD_SEARCH_INDEX_SQL = f"""
SELECT field, term, url, count(*) AS tf, dl FROM (SELECT field, url, dl, unnest(terms) AS term FROM ({_FIELD_TERMS_SQL}) f) t
GROUP BY field, term, url, dl
"""

INDEX_STATS_SQL = f"SELECT field, count(*) AS n_docs, avg(dl) AS avgdl FROM ({_FIELD_TERMS_SQL}) f GROUP BY field"


def _queries_sql(queries) -> str:
    rows = ", ".join("('" + q.replace("'", "''") + "')" for q in queries)
    return f"(VALUES {rows}) q(query)"


def explain_search_sql(queries=DEFAULT_QUERIES) -> str:
    return f"""
WITH postings AS ({BUILD_SEARCH_INDEX_SQL}), stats AS ({INDEX_STATS_SQL}),
qterms AS (SELECT DISTINCT query, unnest(list_distinct(list_transform(regexp_extract_all(query, '[\\p{{L}}\\p{{N}}]+'), lambda x: lower(x)))) AS term
           FROM {_queries_sql(queries)}),
dfs AS (SELECT field, term, count(*) AS df FROM postings WHERE term IN (SELECT term FROM qterms) GROUP BY field, term)
SELECT q.query, p.url, p.field, p.term, p.tf, p.dl, d.df,
       ln(1 + (s.n_docs - d.df + 0.5) / (d.df + 0.5)) AS idf,
       ln(1 + (s.n_docs - d.df + 0.5) / (d.df + 0.5)) * p.tf * 2.2 / (p.tf + 1.2 * (0.25 + 0.75 * p.dl / s.avgdl)) AS part
FROM qterms q JOIN postings p ON p.term = q.term JOIN dfs d ON d.field = p.field AND d.term = p.term
JOIN stats s ON s.field = p.field
"""


def _scores_sql(queries) -> str:
    return f"""SELECT query, url, max(s) AS score FROM (
  SELECT query, url, field, sum(part) * CASE field WHEN 'title' THEN 5.0 ELSE 1.0 END AS s
  FROM ({explain_search_sql(queries)}) e GROUP BY query, url, field) f GROUP BY query, url"""


def search_sql(queries=DEFAULT_QUERIES) -> str:
    return f"""
SELECT query, CAST(rank AS INTEGER) AS rank, url, title, abstract, score FROM (
  SELECT s.query, s.url, u.title, u.abstract, s.score,
         row_number() OVER (PARTITION BY s.query ORDER BY CAST(printf('%.8e', s.score) AS DOUBLE) DESC, s.url) AS rank
  FROM ({_scores_sql(queries)}) s JOIN ({ARTICLE_UPSERT_SQL}) u ON u.url = s.url) r
WHERE rank <= 10
"""


def search_with_rank_sql(queries=DEFAULT_QUERIES, weight: float = 1.0) -> str:
    return f"""
WITH pr AS ({PAGERANK_SQL}), n AS (SELECT count(*) AS n FROM pr)
SELECT query, CAST(position AS INTEGER) AS position, url, score, pagerank, rank_score FROM (
  SELECT query, url, score, pagerank, rank_score,
         row_number() OVER (PARTITION BY query ORDER BY CAST(printf('%.8e', rank_score) AS DOUBLE) DESC, url) AS position
  FROM (SELECT s.query, s.url, s.score, coalesce(pr.rank, 0.0) AS pagerank,
               s.score * (1 + {weight!r} * ln(1 + (SELECT n FROM n) * coalesce(pr.rank, 0.0))) AS rank_score
        FROM ({_scores_sql(queries)}) s LEFT JOIN pr ON pr.id = s.url) j) r
WHERE position <= 10
"""


EXPLAIN_SEARCH_SQL = explain_search_sql()
SEARCH_SQL = search_sql()
SEARCH_WITH_RANK_SQL = search_with_rank_sql()
