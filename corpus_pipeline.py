"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir), works on all that the one before it kept, and
returns documents again; the last returns where their tokens go. Between stages the
documents are written as Parquet, so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtrail.llm import near_duplicates, personal_data, queries, quality
from logtrail.llm.places import PLACE, place
from logtrail.session import scratch_path
from logtrail.sources.tables import read_table


def _rows(docs: DataFrame) -> DataFrame:
    """Every document as one struct beside its place in the table's files.

    Places tell rows apart where doc_ids are repeated or null, and are the same whenever the
    files are read. No column of the documents can clash with those that a stage adds.
    """
    return docs.select(*place(), F.struct("*").alias("doc"))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, those without text included."""
    return docs.filter(quality.judgement(F.col("text"))["kept"])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates, and every document without words."""
    groups = near_duplicates.near_duplicate_groups(docs)
    return _rows(docs).join(groups.filter("chosen"), [*PLACE], "left_semi").select("doc.*")


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data and secrets in every text by their kind; other texts, null ones included, stay as they are."""
    rows = _rows(docs)
    found = personal_data.find_personal_data(rows.select(F.monotonically_increasing_id().alias("row"), *PLACE, F.col("doc.text").alias("text")))
    found = found.filter(F.size("spans") > 0).select(*PLACE, "spans").checkpoint()
    text = personal_data.redacted(F.col("doc.text"), F.col("spans"))
    changed = rows.join(found, [*PLACE], "left").withColumn("text", F.when(F.col("spans").isNotNull(), text))
    new = {"text": F.col("text"), "n_chars": F.length("text")}
    return changed.select(
        *(F.coalesce(new[c].cast(t), F.col("doc")[c]).alias(c) if c in new else F.col("doc")[c].alias(c) for c, t in docs.dtypes)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the tokens of every document in sequences of at most 2048."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents and return what the last one gives."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
