"""From raw documents to training tokens, in five stages over the ``documents`` table.

Each stage takes the documents that the one before left, written as Parquet and
read again, and calls one operator of ``quarry.llm``:

1. quality rules: rejected documents go
2. near duplicates: one document of each group stays
3. repeated passages: cut from all documents but the first that holds them
4. mixing: sources meet their target weights, by repeating or leaving out blocks
5. encoding: texts become token ids
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bpe import encode_documents
from quarry.llm.mixing import mixed_documents
from quarry.llm.near import near_duplicates
from quarry.llm.quality import judge_documents
from quarry.llm.spans import remove_repeated_passages
from quarry.llm.tables import read_table, stored


def _keep(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents whose verdict is to stay; rows of one doc_id have one verdict."""
    stay = verdicts.filter("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(stay, docs["doc_id"].eqNullSafe(stay["kept_id"]), "left_semi")


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return _keep(docs, judge_documents(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return _keep(docs, near_duplicates(docs))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that earlier ones hold; those left without text go."""
    cut = remove_repeated_passages(docs)
    return cut.filter((F.col("removed_sentences") == 0) | (F.trim("text") != "")).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the proportions of the mix: a row for each time that one is taken."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with token ids in place of their text."""
    return encode_documents(docs).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("mixing", mix_to_weights),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
