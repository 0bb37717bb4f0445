"""Build training sequences from raw documents: filter, deduplicate, redact PII and pack.

Each stage takes the session, the previous stage's output and the table directory. All but the
last preserve their input columns, including any besides `doc_id`, `text` and `lang`. The filter
stages drop rows with a null id and deduplicate by id. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from loadwright.llm import packing, pii, quality
from loadwright.llm.documents import filter_documents
from loadwright.llm.exact_dedup import find_duplicate_groups
from loadwright.llm.minhash_dedup import near_duplicate_groups
from loadwright.llm.queries import table, build_training_chunks, load_trusted_texts
from loadwright.scratch import materialize


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, blank and low-quality texts, using the trusted texts in `sf_dir` as reference."""
    return filter_documents(
        docs, quality.classify_quality(docs, load_trusted_texts(spark, sf_dir))
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the smallest id. Null is treated as empty."""
    return filter_documents(docs, find_duplicate_groups(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster.

    Texts are clustered at 80% similarity of their five-word shingles. Blank texts are all kept.
    """
    return filter_documents(
        docs, near_duplicate_groups(docs, shingle_words=5, threshold=0.8)
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and update `n_chars`. All rows are kept, and null texts stay null."""
    masked_df = docs.withColumn("text", pii.redact_pii(col("text")))
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with token ids. Null text yields only the end token."""
    sequences_df = packing.number(build_training_chunks(docs))
    return sequences_df.select(*sequences_df.drop("ids").columns, "ids")


STAGES = [
    ("quality", drop_junk),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir)).rows
    return docs
