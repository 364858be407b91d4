"""From raw documents to training batches: rules, classifier, near-duplicates, personal data, packing.

Every stage works on all that the one before kept, and its decisions take
effect: rejected documents and near-duplicates go, failing lines and personal data
leave the texts. All stages but the last return the columns of ``documents``.
Each result is written to the shared checkpoint folder before the next stage
reads it, so a lost executor never sends the work further back than one stage.

Ids need not be unique or known: every row is a document of its own. The batches
hold the tokens of the final texts, so nothing is looked up by id afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.config import scratch_path
from tierforge.llm.line_rules import clean_lines
from tierforge.llm.packing import pack_texts, ranks_path
from tierforge.llm.private_data import redact
from tierforge.llm.simhash import distinct_documents
from tierforge.llm.weak_labels import classify


def _with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes failing lines, and documents that are bad or lose too much."""
    return _with_length(clean_lines(docs).where("kept").withColumn("text", F.col("cleaned")), docs.columns)


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes documents that the classifier finds bad."""
    return classify(docs).where("good").select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates."""
    return distinct_documents(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by its kind in brackets."""
    return _with_length(redact(docs), docs.columns)


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deals the documents' tokens into batches for training."""
    return pack_texts(docs, ranks_path())


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the last one's result."""
    work = scratch_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
