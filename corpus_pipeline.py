"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame that is written as Parquet and read again
as the next one's docs.  All but the last return the columns of documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.llm.mixing import mix_documents
from marketstar.llm.packing import pack_documents
from marketstar.llm.passages import remove_repeated_passages
from marketstar.llm.quality import keep_good_documents
from marketstar.llm.similar import similar_documents
from marketstar.session import checkpoint_root


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that break a quality rule."""
    return keep_good_documents(docs)


def one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of similar documents; those without an id stay."""
    gone = similar_documents(docs).where("doc_id != class_id").select("doc_id").distinct()
    # Rows repeated with the same id and text are copies of one document, too.
    named = docs.where("doc_id is not null").join(gone, "doc_id", "left_anti").withColumn("_text", F.xxhash64("text"))
    return (named.dropDuplicates(["doc_id", "_text"]).select(docs.columns)
            .union(docs.where("doc_id is null")))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a document that they make up entirely goes."""
    cut = remove_repeated_passages(docs).where("n_removed = 0 or n_removed < n_words")
    return cut.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents as often as their source's target asks for."""
    return mix_documents(docs).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into token pieces and place them in sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", good_documents),
    ("similar documents", one_of_each_class),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in sf_dir; their tables stay in a new folder of the shared one."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
