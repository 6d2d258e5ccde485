"""Turn raw documents into packed training sequences: filter, deduplicate, mask secrets and pack.

Each stage consumes the previous stage's output. Outputs are materialized as Parquet on shared
storage, so losing an executor only requires recomputing part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from caseledger.llm.corpus import read_corpus
from caseledger.llm.near_duplicates import drop_near_duplicates
from caseledger.llm.packing import load_byte_level_encoder, pack_documents
from caseledger.llm.quality import drop_low_quality
from caseledger.llm.secret_scan import redact_secrets
from caseledger.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the current quality policy. Null and empty texts are dropped."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document (lowest id) per cluster linked by 80% five-word shingle similarity."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a mask. Documents without secrets pass through unchanged."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each chunk's token ids and position."""
    return pack_documents(docs, load_byte_level_encoder())


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
