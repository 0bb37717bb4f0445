"""Queries that run each operator on a folder's `documents`, `labels` and `embeddings` tables.

Vocabulary files are loaded from TOKENIZER_DIR. Texts, spans and token ids are reported as digests,
so that runs can be compared without handling the data itself.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)
from tokenizers import Tokenizer

from loadwright.llm import byte_bpe, language_id, packing, pii, quality, secret_scan
from loadwright.llm.documents import among, doc_id, select_texts
from loadwright.llm.embedding_dedup import find_near_duplicate_vectors
from loadwright.llm.exact_dedup import find_duplicate_groups, normalise_whitespace
from loadwright.llm.minhash_dedup import near_duplicate_groups
from loadwright.llm.token_counts import Unigram, count_tokens
from loadwright.llm.tokenizing import tokenize
from loadwright.llm.words import get_tokenizer_path
from loadwright.scratch import new_scratch_path
from loadwright.targets.table import Table

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT_ID = 1


def table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def load_trusted_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the documents labelled as high quality and not as toxic, with their languages."""
    labels = table(spark, folder, "labels")
    trusted_labels = labels.where((col("quality") == 1) & ~col("toxic").eqNullSafe(1))
    return among(table(spark, folder), trusted_labels, col("lang"))


def build_training_chunks(docs: DataFrame) -> DataFrame:
    """Tokenize `docs` with the word-level BPE vocabulary and split them into checksummed chunks."""
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path("word_bpe_49k.json")))
    chunks = packing.chunk_documents(
        tokenize(docs, tokenizer, END_OF_DOCUMENT_ID), SEQUENCE_LENGTH
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def _build_span_report(findings: DataFrame, base_kinds: Iterable[str]) -> DataFrame:
    """Return span counts per base kind, a digest of the base spans, and all spans as a string."""
    kinds = list(base_kinds)

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return findings.select(
        doc_id().alias("doc_id"),
        *[size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document against the trusted set, and reject the outliers in each language."""
    return quality.classify_quality(
        table(spark, folder), load_trusted_texts(spark, folder)
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates after whitespace normalisation, marking the first of each as kept."""
    docs = table(spark, folder)
    digest = sha2(normalise_whitespace(col("text")), 256).alias("digest")
    digests = select_texts(docs).select(col("doc_id").alias("id"), digest).groupBy("id")
    digest_by_id = digests.agg(F.min("digest").alias("text_sha256"))
    return (
        find_duplicate_groups(docs)
        .join(digest_by_id, col("doc_id").eqNullSafe(col("id")))
        .drop("id")
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Detect PII in every document, such as email addresses and phone, card and account numbers."""
    findings = pii.detect_pii(table(spark, folder))
    return _build_span_report(
        findings, (recognizer.kind for recognizer in pii.BASE_RECOGNIZERS)
    )


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with byte-level BPE, then decode the token ids back to text."""
    vocabulary = byte_bpe.ByteBpe.from_file(get_tokenizer_path("byte_bpe_50k.tiktoken"))
    return byte_bpe.encode(table(spark, folder), vocabulary, round_trip=True).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens in the highest-scoring segmentation of every document."""
    vocabulary = Unigram.from_sentencepiece(get_tokenizer_path("piece_bpe_32k.model"))
    return count_tokens(table(spark, folder), vocabulary)


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents by word-bigram Jaccard similarity >= 0.8, marking the first as kept."""
    return near_duplicate_groups(table(spark, folder), shingle_words=2, threshold=0.8)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings by cosine similarity >= 0.95, marking the first of each group as kept."""
    return find_near_duplicate_vectors(
        table(spark, folder, "embeddings"), threshold=0.95
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document with a model trained on 75% of them."""
    docs = table(spark, folder)
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = language_id.identify_languages(
        docs, language_id.train(docs.where(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Split every document into training sequences that need no padding."""
    return packing.number(build_training_chunks(table(spark, folder)).drop("ids"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Detect passwords, keys and tokens in every document, starting from an empty ledger."""
    ledger = Table(spark, new_scratch_path(spark, "secret-ledger"))
    scan = secret_scan.scan_versions(table(spark, folder), ledger, place=["doc_id"])
    return _build_span_report(
        scan.findings, (rule.kind for rule in secret_scan.BASE_RULES)
    )
