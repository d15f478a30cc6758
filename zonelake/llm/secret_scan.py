"""Detect credentials using known patterns and statistical randomness tests.

Every long string that matches an encoding's alphabet is a candidate, and is reported unless the
tests in ``randomness`` detect structure in it, as they do for names and paths. A false discovery is
therefore a missed secret. The Benjamini-Hochberg procedure bounds the expected fraction of these
among the dismissed candidates. It runs separately per encoding and length bucket: the tests have
far more power on long strings, whose many small p-values would otherwise loosen the threshold for
short strings.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonelake.llm.corpus import doc_id, null_to_empty
from zonelake.llm.expressions import let, prefix_scan, prefix_sums
from zonelake.llm.randomness import (
    combined_p_value,
    infer_encoding,
    run_randomness_tests,
)
from zonelake.operators.lookup import cross_join_single_row
from zonelake.workspace import save

_SECRET_NAME_PATTERN = "(?i:password|passwd|secret|token|api_?key)"
PATTERNS = {
    "assign": rf"""{_SECRET_NAME_PATTERN}["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
MIN_ASSIGNED_CHARS = 6

RANDOM = "random"
KINDS = [*PATTERNS, RANDOM]
CANDIDATE_PATTERN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"

FALSE_DISCOVERY_RATE = 0.01

# p-values are bucketed on a log scale, with this many buckets per factor of two.
_GRID_STEPS = 8


def find_secrets(
    documents: DataFrame, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Return ``doc_id`` and the secret ``spans`` (``kind``, ``start``, ``end``) for each input row.

    Offsets are in code points and ``end`` is exclusive. Spans are sorted by start, then in
    ``KINDS`` order. Matches of the same pattern never overlap, but those of different patterns may.
    A ``random`` span is added only if no pattern match already covers it.

    Texts are never truncated; null or empty text has no spans. Null ids and duplicate rows are
    preserved, and a duplicate string counts once towards the thresholds. Other columns are ignored,
    and empty input gives empty output. Secret values are never stored or shuffled.
    """
    text = null_to_empty("text")
    scanned_df = save(
        documents.select(
            doc_id(),
            _find_pattern_spans(text).alias("matches"),
            _find_candidates(text).alias("candidates"),
        )
    )

    def is_random(candidate: Column) -> Column:
        threshold = F.try_element_at("limits", candidate.family)
        return threshold.isNull() | (candidate.evidence < threshold)

    random_spans = F.transform(
        F.filter("candidates", is_random),
        lambda candidate: _build_span(RANDOM, candidate),
    )
    spans = F.transform(
        let(F.sort_array(F.concat("matches", random_spans)), _drop_covered_spans),
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    thresholds_df = _compute_fdr_thresholds(
        scanned_df.select(F.inline("candidates")), false_discovery_rate
    )
    return cross_join_single_row(scanned_df, thresholds_df).select(
        "doc_id", spans.alias("spans")
    )


def _drop_covered_spans(spans: Column) -> Column:
    """Drop ``random`` spans that are contained in an earlier span. The input must be sorted."""

    def filter_spans(running_max_end: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            return (span.kind != RANDOM) | (
                span.end > F.zeroifnull(F.get(running_max_end, i - 1))
            )

        return F.filter(spans, should_keep)

    return let(prefix_scan(spans.end, F.greatest), filter_spans)


def _build_span(kind: str, match: Column) -> Column:
    """Build a span struct that sorts by start offset, then in ``KINDS`` order."""
    rank_col = F.lit(KINDS.index(kind)).alias("rank")
    kind_col = F.lit(kind).alias("kind")
    return F.struct(
        match.start.alias("start"), rank_col, kind_col, match.end.alias("end")
    )


def _find_pattern_spans(text: Column) -> Column:
    def has_long_value(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match.value, PATTERNS["assign"], 1))
            >= MIN_ASSIGNED_CHARS
        )

    def find_spans(kind: str) -> Column:
        matches = _locate_matches(text, PATTERNS[kind])
        # Check the length outside the regex, since a short assignment must still consume its text.
        matches = F.filter(matches, has_long_value) if kind == "assign" else matches
        return F.transform(matches, lambda match: _build_span(kind, match))

    return F.concat(*map(find_spans, PATTERNS))


def _find_candidates(text: Column) -> Column:
    """Find candidates with their test ``family`` and ``evidence`` of structure (bucketed -log p)."""

    def score_candidate(match: Column, encoding: Column) -> Column:
        p_value = combined_p_value(run_randomness_tests(match.value, encoding))
        length_bucket = F.floor(2 * F.log2(match.end - match.start))
        candidate = F.struct(
            match.start.alias("start"),
            match.end.alias("end"),
            F.xxhash64(match.value).alias("identity"),
            F.concat_ws("/", encoding, length_bucket.cast("string")).alias("family"),
            F.floor(-_GRID_STEPS * F.log2(p_value)).alias("evidence"),
        )
        return F.when(encoding.isNotNull(), candidate)

    def build_candidate(match: Column) -> Column:
        return let(
            infer_encoding(match.value),
            lambda encoding: score_candidate(match, encoding),
        )

    return F.array_compact(
        F.transform(_locate_matches(text, CANDIDATE_PATTERN), build_candidate)
    )


def _locate_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``value``, ``start`` and ``end`` by summing match and gap lengths."""

    def build_match(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.struct(value.alias("value"), start.alias("start"), end.alias("end"))

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        lengths = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        matches = F.zip_with(values, prefix_sums(lengths), build_match)
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _compute_fdr_thresholds(
    candidates_df: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Return one row whose ``limits`` maps each family to the minimum evidence for a discovery.

    The threshold is the largest bucketed p-value that keeps expected false discoveries within the
    given rate. There are at most a few hundred families, each with one row per p-value bucket.
    """
    histogram_df = candidates_df.groupBy("family", "evidence").agg(
        F.count_distinct("identity").alias("n")
    )
    family_window = Window.partitionBy("family")
    n_discoveries = F.sum("n").over(family_window.orderBy(F.desc("evidence")))
    expected_false = F.sum("n").over(family_window) * F.pow(
        2.0, -F.col("evidence") / _GRID_STEPS
    )
    thresholds_df = (
        histogram_df.withColumn(
            "is_safe", expected_false <= false_discovery_rate * n_discoveries
        )
        .where("is_safe")
        .groupBy("family")
        .agg(F.min("evidence").alias("evidence"))
    )
    return thresholds_df.agg(
        F.map_from_entries(F.collect_list(F.struct("*"))).alias("limits")
    )
