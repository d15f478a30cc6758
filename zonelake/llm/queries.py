"""Queries that run each operator with production settings on a directory of corpus tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonelake.llm.corpus import null_to_empty, read_documents
from zonelake.llm.exact_dedup import find_exact_duplicates
from zonelake.llm.licence_scan import scan_licences
from zonelake.llm.line_dedup import drop_frequent_lines
from zonelake.llm.mixing import Mixture, mix_sources
from zonelake.llm.near_dedup import find_near_duplicates
from zonelake.llm.packing import pack_documents
from zonelake.llm.quality import BASE_POLICY, apply_policy, compute_quality_metrics
from zonelake.llm.secret_scan import PATTERNS, RANDOM, find_secrets
from zonelake.llm.token_counts import count_tokens
from zonelake.workspace import save

PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
COUNTING_TOKENIZER = "piece_bpe_32k.model"

# The token budget equals the corpus size, with curated domains and smaller languages upsampled.
TRAINING_MIXTURE = Mixture(
    domain_of_source={
        **dict.fromkeys(
            ("src10", "src11", "src12", "src13", "src14", "src15"), "books"
        ),
        **dict.fromkeys(("src16", "src17", "src18", "src19"), "encyclopedias"),
    },
    default_domain="web",
    domain_weights={"web": 0.5, "books": 0.3, "encyclopedias": 0.2},
    lang_weights={"en": 3, "de": 1, "fr": 1, "es": 1},
    max_epochs=2,
)


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect full licence texts, headers and notices in each document."""
    return scan_licences(read_documents(spark, source_dir))


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster near duplicates using five-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicates(read_documents(spark, source_dir))


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the position and checksum of each document chunk in 2,048-token sequences."""
    return pack_training_chunks(read_documents(spark, source_dir)).drop("ids")


def pack_training_chunks(documents: DataFrame) -> DataFrame:
    """Pack documents with the production tokenizer and add a CRC-32 of each chunk's token ids."""
    chunks = pack_documents(
        documents, get_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def exact_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document with its canonical copy and the SHA-256 digest of its text."""
    digest = F.sha2(null_to_empty("text"), 256)
    documents = read_documents(spark, source_dir).withColumn("text_sha256", digest)
    return find_exact_duplicates(documents, carry=["text_sha256"])


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Materialize quality metrics for all documents and apply the base and standard policies."""
    metrics = apply_policy(
        save(compute_quality_metrics(read_documents(spark, source_dir)))
    )
    metrics = metrics.withColumn(
        "base_failed", ~BASE_POLICY.keeps(F.col("failure_bits"))
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return metrics.select(
        *dict.fromkeys([*leading_cols, "base_failed", "kept", *metrics.columns])
    )


def deduplicated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop lines shared by ten or more documents; return line counts and the cleaned text's hash."""
    cleaned = drop_frequent_lines(read_documents(spark, source_dir))
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of its pattern spans, and all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.format_string("%s:%s:%s", s.kind, s.start, s.end)
        )
        return F.concat_ws(",", entries)

    return find_secrets(read_documents(spark, source_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size(filter_spans(RANDOM)).cast("long").alias("n_random"),
    )


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the pre-tokens and tokens in each document."""
    return count_tokens(
        read_documents(spark, source_dir), get_tokenizer_path(COUNTING_TOKENIZER)
    )


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the training mixture, with one row per sampled document and epoch."""
    sampled = mix_sources(read_documents(spark, source_dir), TRAINING_MIXTURE)
    return sampled.select("doc_id", "epoch", "domain", "lang", "source", "n_tokens")
