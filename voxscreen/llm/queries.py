"""The text operators applied to whole tables of a folder.

Each function takes (spark, folder) and returns a DataFrame keyed by the id of
the table's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from ..workspace import new_run_dir
from . import byte_pairs, warc
from .conversation_repair import edit_report, find_edits, repaired_turns
from .decontamination import contamination
from .digests import joined_digests
from .exact_dedup import find_exact_duplicates
from .jaccard_join import similar_groups
from .minhash import near_duplicate_lines
from .packing import pack_documents
from .passages import repeated_passages
from .quality import AdditiveModel, fit_quality
from .secret_search import BASE_RULES, find_secrets, spans_text
from .toxicity import ToxicityModel, fit_toxicity

KEEP_QUALITY = 0.7
TOXIC = 0.5


def remainder(doc_id: Column, parts: int) -> Column:
    """Which of `parts` equal shares an id belongs to, the same on every run."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def line_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of `documents` that repeats another one, exactly or with small
    changes, and the line of its group that is kept."""
    found = near_duplicate_lines(read_table(spark, folder, "documents"))
    return found.withColumnRenamed("id", "doc_id").drop("fp")


def paragraph_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every paragraph of `documents` that repeats another one, exactly or with
    some words changed, and every piece of a longer passage that does, wherever
    its lines break; and which of each group is kept.

    Whole paragraphs have their number in `paragraph`; pieces of passages have
    their first byte's place in `start` instead.
    """
    found = repeated_passages(read_table(spark, folder, "documents"))
    return found.withColumnRenamed("id", "doc_id").drop("fp")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of ten words that it
    shares with `benchmark`, and with which items; `near_item_ids` are the items
    whose rarest words it has close together, as changed copies do."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), nearby=True)
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "near_item_ids")


def quality_model(docs: DataFrame, labels: DataFrame) -> AdditiveModel:
    """The quality model, fitted on three quarters of the labels."""
    return fit_quality(docs, labels.where(remainder(F.col("doc_id"), 4) != 2))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document by the quality model; `held_out` tells the
    documents whose labels it has not seen."""
    docs = read_table(spark, folder, "documents")
    score = quality_model(docs, read_table(spark, folder, "labels")).score(F.col("text"))
    return (docs.select("doc_id", (remainder(F.col("doc_id"), 4) == 2).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= KEEP_QUALITY).cast("int")))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one with the same text that is kept."""
    found = find_exact_duplicates(read_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, keys and tokens: counts and a digest
    for the three basic kinds, and all places."""
    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = find_secrets(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_RULES))
    return found.select(F.col("id").alias("doc_id"), *[count(rule.kind) for rule in BASE_RULES],
                        F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write `pages` to WARC archives, copies as references, and read back what
    they hold for each page."""
    archives = new_run_dir(spark, "archives")
    warc.write_archives(warc.archive_rows(read_table(spark, folder, "pages")), archives)

    def page(record: str) -> Column:
        return F.regexp_extract(record, r"^<urn:page:(.*):[0-9a-f]{64}>$", 1).try_cast("long")

    return warc.read_pages(spark, archives).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        F.when(F.col("type") == "revisit", page("refers_to")).alias("refers_to"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each token piece of every document lies in sequences of 1024 tokens."""
    return pack_documents(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """The toxicity model, fitted on four fifths of the ids: texts confirmed as
    toxic, and any texts.  The labels also give the share of toxic texts."""
    seen = labels.where((remainder(F.col("doc_id"), 5) != 0) & F.col("toxic").isNotNull())
    share = seen.agg(F.avg("toxic")).first()[0] or 0.0
    return fit_toxicity(docs, seen.where("toxic = 1").select("doc_id"),
                        docs.where(remainder(F.col("doc_id"), 5) != 0).select("doc_id"), share)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document by the toxicity model; `held_out` tells the
    documents it has not seen."""
    docs = read_table(spark, folder, "documents")
    score = toxicity_model(docs, read_table(spark, folder, "labels")).score(F.col("text"))
    return (docs.select("doc_id", (remainder(F.col("doc_id"), 5) == 0).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC).cast("int")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their five-word runs."""
    found = similar_groups(read_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, counted and digested, and a digest of what they decode to."""
    docs = read_table(spark, folder, "documents")
    coded = docs.select("doc_id", byte_pairs.encode(F.col("text")).alias("ids"))
    coded = coded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), byte_pairs.decode(F.col("ids")).alias("decoded"))
    return coded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and cheapest edits of every conversation in `conversations` (one
    column of ids), and a digest of its repaired turns; zeros for those without turns."""
    edits = find_edits(turns)
    spoken = repaired_turns(turns, edits).select("conv_id", "position", F.concat_ws(":", "role", "text").alias("piece"))
    digests = joined_digests(spoken, ["conv_id"], "position", "\n").withColumnRenamed("sha256", "repaired_sha256")
    zeros = {c: 0 for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
    found = conversations.toDF("conv_id").distinct().join(edit_report(edits), "conv_id", "left").join(digests, "conv_id", "left")
    return found.fillna(zeros | {"audit": ""}).withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)))
