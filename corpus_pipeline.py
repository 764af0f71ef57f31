"""From raw documents to packed training sequences.

Documents that break the quality rules go, then all but one of each group of
near copies, then passages that repeat earlier ones; what is left is tokenised
and packed.  Each stage's result is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm import packing, quality_rules, simhash, suffix_dedup
from contrail.llm.queries import WORD_BPE, tokenizer_file
from contrail.llm.storage import stored
from contrail.sources.tables import read_table


def carried(docs: DataFrame) -> DataFrame:
    """Ids and texts with their whole rows beside them, so that no stage's columns meet those of the table."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality_rules.judge(carried(docs)).where("kept").select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.one_of_each(carried(docs)).select("document.*")


def remove_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts lose repeated passages; a document of which nothing is left goes."""
    cleaned = suffix_dedup.without_repeats(carried(docs), as_text=True).where("kept <> ''")
    changed = {"text": F.col("kept"), "n_chars": F.length("kept").cast(docs.schema["n_chars"].dataType)}
    return cleaned.select(*[changed.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack_documents(docs, tokenizer_file(WORD_BPE))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicate removal", keep_one_of_each),
    ("repeated passage removal", remove_repeats),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
