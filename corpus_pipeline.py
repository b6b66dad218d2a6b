"""From raw documents to packed training sequences.

STAGES are applied in order.  Each takes (spark, docs, folder), where `folder`
holds the tables `labels` and `benchmark`, and returns the documents it keeps
with all their columns; the last returns the places of their token pieces.
Between stages the documents are written to the shared store, so a lost
executor or a stopped job costs one stage at most.

All stages accept null ids and texts, repeated rows, empty tables and further
columns of any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voxscreen.llm.common import store, without
from voxscreen.llm.decontamination import contamination
from voxscreen.llm.exact_dedup import find_exact_duplicates
from voxscreen.llm.jaccard_join import similar_groups
from voxscreen.llm.packing import pack_documents
from voxscreen.llm.queries import TOXIC, toxicity_model
from voxscreen.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    score = toxicity_model(docs, read_table(spark, folder, "labels")).score(docs["text"])
    return docs.where(score < TOXIC)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts the document with the largest id."""
    found = store(find_exact_duplicates(docs), "copies")
    stays = found.where("kept").select("id", "fp", "repeats")
    gone = found.where("not id <=> keep_id").select("id", "fp").distinct()
    return without(docs, gone, stays.where("repeats > 1"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of similar documents the one with the smallest id."""
    found = store(similar_groups(docs), "similar")
    gone = found.where("id != component_id").select("id", "fp").distinct()
    return without(docs, gone, found.where("repeats > 1 and copy = 1 and id <=> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a benchmark passage."""
    found = contamination(docs, read_table(spark, folder, "benchmark"))
    return without(docs, store(found.where("n_hit > 0").select("id", "fp").distinct(), "contaminated"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all token pieces in sequences of 1024 tokens."""
    return pack_documents(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table `documents` of a folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name)
    return docs
