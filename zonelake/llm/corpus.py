"""Text corpus schemas, readers and column helpers shared by all operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CONVERSATIONS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

# ASCII space, tab and line breaks, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

BYTES_PER_TOKEN = 4


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """``<folder>/documents.parquet``: one row per document."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        f"{corpus_dir}/documents.parquet"
    )


def read_conversations(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read ``<corpus_dir>/conversations.parquet``, which has one row per turn."""
    return spark.read.schema(CONVERSATIONS_SCHEMA).parquet(
        f"{corpus_dir}/conversations.parquet"
    )


def doc_id() -> Column:
    """Cast ``doc_id`` to bigint so that its hash does not depend on the input integer type."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def null_to_empty(col_name: str) -> Column:
    """Replace nulls in a string column with the empty string."""
    return F.coalesce(F.col(col_name), F.lit(""))


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def unpack_row(field_names: Sequence[str], **overrides: Column) -> list[Column]:
    """Unpack the given fields of ``row`` into columns, replacing or adding any in ``overrides``."""
    columns = {
        name: overrides.pop(name.lower(), F.col("row")[name]) for name in field_names
    } | overrides
    return [column.alias(name) for name, column in columns.items()]


def estimated_tokens(text: Column) -> Column:
    """Estimate the token count without a tokenizer, assuming four UTF-8 bytes per token."""
    return F.ceil(F.octet_length(text) / BYTES_PER_TOKEN)
