"""Filter, deduplicate, mix and pack raw documents into training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS_FOLDER OUTPUT

Each stage is checkpointed to shared storage as Parquet and read back by the next, so losing an
executor reruns only that executor's tasks. All stages except the last preserve the input schema.
Every stage accepts text of any length without truncation, treats null text as empty, and returns
an empty DataFrame for empty input.
"""

import argparse
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from zonelake.llm.corpus import read_documents, pack_row
from zonelake.llm.exact_dedup import drop_exact_duplicates
from zonelake.llm.mixing import mix_sources
from zonelake.llm.near_dedup import drop_near_duplicates
from zonelake.llm.quality import drop_low_quality
from zonelake.llm.queries import TRAINING_MIXTURE, pack_training_chunks
from zonelake.workspace import save

# Upsampling would reintroduce duplicates, so approximate the target weights by downsampling to 80%.
SINGLE_EPOCH_MIXTURE = replace(TRAINING_MIXTURE, budget_share=0.8, max_epochs=1)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the default quality policy.

    Rows with null or empty text are dropped. Each row is evaluated independently, so duplicate rows
    are all kept or all dropped. Other columns pass through, regardless of their names or nulls.
    """
    return drop_low_quality(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the largest ID per group.

    Null and empty texts form one group, non-null IDs take precedence over null IDs, and duplicate
    rows collapse to one. Other columns pass through, regardless of their names or nulls.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster.

    Texts without words form one cluster, non-null IDs take precedence over null IDs, and duplicate
    rows are all kept or all dropped. Other columns pass through, regardless of their names or
    nulls.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents without replacement according to the target mixture weights.

    Rows with null or empty text are dropped, a null language or source forms its own stratum, and
    duplicate rows are sampled together. Other columns pass through, regardless of their names or
    nulls.
    """
    wrapped_df = docs.select("doc_id", "text", "lang", "source", pack_row())
    return mix_sources(wrapped_df, SINGLE_EPOCH_MIXTURE).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's token IDs and sequence position.

    Null or empty text yields only the EOS token. Duplicate rows and rows with a null ID are packed
    like any other row. Other columns are ignored.
    """
    return pack_training_chunks(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of what remains of ``<sf_dir>/documents.parquet``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
