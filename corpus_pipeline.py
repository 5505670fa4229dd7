"""Turn raw documents into packed training sequences, one stage after another.

Each stage takes the session, the documents that the stage before kept and
the folder of input tables, and returns a DataFrame.  ``run`` writes every
result as Parquet before the next stage reads it, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.line_dedup import without_shared_lines
from orderlens.llm.packing import packed_sequences
from orderlens.llm.pseudonyms import pseudonymised
from orderlens.llm.queries import EXAMPLE_KEY, tokenizer_file
from orderlens.llm.repetition import without_repetitive
from orderlens.llm.similarity_join import similar_groups
from orderlens.sources.scratch import saved


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules on repetition; null texts and texts without words do not."""
    return without_repetitive(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that three or more of them share; null texts stay null, repeated rows count each."""
    return without_shared_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Rows that repeat both id and text become one.  Of different texts under one
    id, all stay unless each has a near duplicate with a smaller id.  Null
    ids, null texts and texts without words stay.
    """
    found = saved(similar_groups(docs).groupBy("doc_id").agg(
        F.bool_and(F.col("doc_id") != F.col("component_id")).alias("other"), F.count("*").alias("held"))
        .where("other or held > 1"))
    kept = docs.join(found.where("other"), "doc_id", "left_anti").select(docs.columns)
    repeated = found.where("not other").select("doc_id")
    once = kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by pseudonyms; null texts stay null, repeated rows stay equal."""
    return pseudonymised(docs, EXAMPLE_KEY)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences; null and empty texts are one end mark, repeated rows are packed each."""
    return packed_sequences(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_repetitive),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs
