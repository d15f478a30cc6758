"""Detect licences by the digest of their normalized text.

Copies of a licence differ in case, punctuation, line breaks, comment markers, numbering, spelling
and the copyright line. Normalization removes these differences, so one hash join on the digest
finds them. The full text is looked up along with each paragraph and line, to catch headers and
notices inside longer documents. A licence that is only mentioned, or is modified, does not match.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from zonelake.llm.corpus import doc_id, null_to_empty
from zonelake.llm.expressions import let
from zonelake.llm.licence_texts import LONG_TEXT_DIGESTS, iter_known_licence_texts
from zonelake.operators.key_filter import BloomFilter
from zonelake.operators.lookup import Lookup
from zonelake.sources.frames import create_small_df
from zonelake.workspace import save

# Maps spellings that are equivalent in licence text to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "favour": "favor",
    "https:": "http:",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "whilst": "while",
}

_SEPARATORS = r"[^\p{L}\p{N}\n]*"
_COPYRIGHT = (
    rf"(?:copyright{_SEPARATORS}(?:c\)|©|\d{{4}}|year\b|yyyy\b)|(?:c\)|©) *\d{{4}})"
)
# Also matches an optional "all rights reserved" on the following line.
_COPYRIGHT_LINE = rf"{_COPYRIGHT}[^\n]*(?:\n{_SEPARATORS}all rights reserved)?"
_ITEM_NUMBER = r"\d{1,2}[.)] "
_IGNORED = rf"(?md)^{_SEPARATORS}(?:{_COPYRIGHT_LINE}|{_ITEM_NUMBER})"

_LICENCE_TEXT_SCHEMA = (
    StructType().add("licence", StringType()).add("text", StringType())
)


def build_catalog(licence_texts: DataFrame) -> DataFrame:
    """Return ``licence`` and ``digest`` for each ``text`` that is not blank after normalization."""
    normalized = licence_texts.select(
        "licence", normalize_text(F.col("text")).alias("wording")
    )
    return normalized.where(F.col("wording").rlike("[^\n]")).select(
        "licence", _digest(F.col("wording"))
    )


def build_standard_catalog(spark: SparkSession) -> DataFrame:
    """Build a catalog of the full texts, headers and notices of common licences."""
    precomputed_digests = create_small_df(
        spark, LONG_TEXT_DIGESTS, _LICENCE_TEXT_SCHEMA
    ).select("licence", F.unhex("text"))
    return build_catalog(
        create_small_df(spark, iter_known_licence_texts(), _LICENCE_TEXT_SCHEMA)
    ).union(precomputed_digests)


def read_catalog(spark: SparkSession, licence_dir: str) -> DataFrame:
    """Read a catalog from a directory of ``<licence>.txt`` files (the SPDX licence list layout)."""
    files = spark.read.text(licence_dir, wholetext=True, pathGlobFilter="*.txt")
    licence = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    return build_catalog(
        files.select(licence, "value").toDF(*_LICENCE_TEXT_SCHEMA.fieldNames())
    )


def normalize_text(text: Column) -> Column:
    """Reduce each line to lowercase alphanumerics, unifying spelling and removing copyright lines."""
    text = F.regexp_replace(F.lower(text), _IGNORED, "")
    for spelling, replacement in EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(spelling), F.lit(replacement))
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", "")


def scan_licences(documents: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Return one row per ``doc_id`` with the sorted ``licences`` found and ``is_licence_text``.

    ``is_licence_text`` is true if the entire text matches a catalog entry. ``catalog`` defaults to
    :func:`build_standard_catalog`. If a digest maps to several licences, all are reported.

    Texts are never truncated; null or empty texts match no licence. Rows with the same id,
    including null, are treated as one document. Other columns are ignored. Empty input produces
    empty output.
    """
    catalog = (
        build_standard_catalog(documents.sparkSession) if catalog is None else catalog
    )
    licences_by_digest = catalog.groupBy("digest").agg(
        F.collect_set("licence").alias("licences")
    )
    licences_by_digest = Lookup(licences_by_digest, ["digest"])

    segments = documents.select(
        doc_id(), F.inline(let(normalize_text(null_to_empty("text")), _segment_digests))
    )
    segments = BloomFilter(licences_by_digest.table.select("digest")).mark(
        segments, ["digest"], "is_likely"
    )
    matches = licences_by_digest.join(
        save(segments.where("is_entire OR is_likely")), identity=["doc_id"]
    )
    return matches.groupBy("doc_id").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("licences")))).alias(
            "licences"
        ),
        F.bool_or(F.col("is_entire") & F.isnotnull("licences")).alias(
            "is_licence_text"
        ),
    )


def _segment_digests(wording: Column) -> Column:
    """Return digests of the full text and of each distinct paragraph or line shorter than it."""
    segments = F.concat(
        F.array(wording), F.split(wording, "\n\n"), F.split(wording, "\n")
    )
    return F.transform(
        F.array_distinct(segments),
        lambda segment, i: F.struct(_digest(segment), (i == 0).alias("is_entire")),
    )


def _digest(wording: Column) -> Column:
    return F.unhex(F.sha2(F.replace(wording, F.lit("\n")), 256)).alias("digest")
