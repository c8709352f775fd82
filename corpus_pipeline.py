"""From raw documents to packed training sequences, in five stages.

Each stage reads what its predecessor kept, written as Parquet, and returns the columns of ``documents``; the last one
returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm.contamination import SHINGLE, with_test_items
from kpiforge.llm.repeated_passages import without_repeats
from kpiforge.llm.sequence_packing import training_sequences
from kpiforge.llm.similarity_join import similar_documents
from kpiforge.llm.toxicity import learn_lexicon, with_toxicity
from kpiforge.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity score does not reject."""
    lexicon = learn_lexicon(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return with_toxicity(docs, lexicon).where("toxicity < 0.5").select(docs.columns)


def drop_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the first, of each class of similar ones."""
    later = similar_documents(docs).where("component_id != doc_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one has; documents left without a word go."""
    cut = without_repeats(docs).where("n_removed = 0 or n_removed < n_words")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_test_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no test item of at least a shingle; shorter ones stand in many texts that know no test."""
    checked = with_test_items(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), SHINGLE)
    return checked.where(F.size("test_items") == 0).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sequences of equal size for training."""
    return training_sequences(docs)


STAGES = [("toxicity", drop_toxic), ("similar documents", drop_similar), ("repeated passages", cut_repeats),
          ("test items", drop_test_items), ("sequence packing", pack)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
