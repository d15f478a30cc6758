"""Rule-based quality filtering backed by a reusable metrics table.

Metrics are computed once per text, and each failed rule sets one bit of ``failure_bits``. Policies
and ablations are evaluated on that bitmask, so changing a policy never requires a corpus rescan.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelake.functions import row_count
from zonelake.llm.corpus import WHITESPACE_CHARS, doc_id, null_to_empty, pack_row
from zonelake.llm.expressions import expand_struct_once, let, total

REPEAT_WINDOW = 8

# ASCII whitespace characters other than the space.
_CONTROL_WHITESPACE = "\t\n\v\f\r"
_LINE_START = r"(?md)^[ \t\r]*+"
_LINE_END = r"[ \t\r]*+(?md)$"

# Failure condition per rule. Append only: a rule's position is its bit in stored metrics tables.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "n_dup_lines >= 3 AND 100 * n_dup_lines > 30 * n_lines",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "shouting": "100 * n_capitals > 50 * n_letters",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "small_vocabulary": "n_distinct_words < 2 * sqrt(n_words)",
    "broken_encoding": "100 * n_broken_chars > word_chars",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "few_sentences": "100 * n_sentence_lines < 12 * n_lines",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_off": "100 * n_ellipsis_lines > 30 * n_lines",
}


def rule_mask(*rules: str) -> int:
    """Return the bitmask for the named rules."""
    if unknown := set(rules) - set(RULES):
        raise ValueError(f"no such rules: {', '.join(sorted(unknown))}")
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule in rules)


@dataclass(frozen=True)
class QualityPolicy:
    """Rejects a text that fails any ``required`` rule or more than ``leeway`` ``advisory`` rules."""

    version: int
    required: int
    advisory: int = 0
    leeway: int = 0

    def keeps(self, failure_bits: Column) -> Column:
        """Return whether a text with these failures passes the policy."""
        n_advisory_failures = F.bit_count(failure_bits.bitwiseAND(self.advisory))
        return (failure_bits.bitwiseAND(self.required) == 0) & (
            n_advisory_failures <= self.leeway
        )


# Valid text, such as a poem or a table of contents, can fail any one of these rules.
_STYLE_RULES_MASK = rule_mask(
    "odd_word_length", "few_sentences", "bullet_list", "trailing_off"
)

BASE_POLICY = QualityPolicy(1, rule_mask("too_few_words", "repeated_passages"))
STANDARD_POLICY = QualityPolicy(
    2, rule_mask(*RULES) & ~_STYLE_RULES_MASK, advisory=_STYLE_RULES_MASK, leeway=1
)
STRICT_POLICY = QualityPolicy(3, rule_mask(*RULES))


def compute_quality_metrics(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, metrics over the full text and ``failure_bits`` for each input row.

    Words are split on ASCII whitespace, and blank lines are not counted. A null or empty text has
    all metrics set to 0 and fails ``too_few_words``. Rows are processed independently, so null ids
    and duplicate rows pass through. Other columns are ignored. Empty input returns no rows.
    """
    return _with_quality_metrics(documents, doc_id())


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` that produced it to the metrics table."""
    return metrics.withColumns(
        {
            "kept": policy.keeps(F.col("failure_bits")),
            "policy_version": F.lit(policy.version),
        }
    )


def drop_low_quality(
    documents: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the rows that pass ``policy``, with all columns regardless of name. No shuffle."""
    metrics = _with_quality_metrics(documents, pack_row())
    return apply_policy(metrics, policy).where("kept").select("row.*")


def compute_rule_ablations(
    metrics: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Count, per rule, the failing documents and the documents and words recovered by removing it.

    Metrics are pre-aggregated to one row per combination of failures. Empty input returns no rows.
    """
    failure_counts = metrics.groupBy("failure_bits").agg(
        row_count().alias("documents"), F.sum("n_words").alias("words")
    )
    rules = [
        F.struct(F.lit(rule).alias("rule"), _rule_bit(rule).alias("bit"))
        for rule in RULES
    ]
    failures = F.col("failure_bits")
    bit = F.col("bit")
    is_recovered = policy.keeps(
        failures.bitwiseAND(F.bitwise_not(bit))
    ) & ~policy.keeps(failures)

    def sum_if(name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(name)).otherwise(0))

    return (
        failure_counts.select("*", F.inline(F.array(*rules)))
        .groupBy("rule")
        .agg(
            sum_if("documents", failures.bitwiseAND(bit) != 0).alias("n_failing"),
            sum_if("documents", is_recovered).alias("n_regained"),
            sum_if("words", is_recovered).alias("words_regained"),
        )
    )


def _with_quality_metrics(documents: DataFrame, passthrough_col: Column) -> DataFrame:
    metrics = documents.select(
        passthrough_col, expand_struct_once(let(null_to_empty("text"), _measure_text))
    )
    failures = [
        F.when(F.expr(condition), _rule_bit(rule)).otherwise(0)
        for rule, condition in RULES.items()
    ]
    return metrics.withColumn("failure_bits", sum(failures))


def _rule_bit(rule: str) -> Column:
    return F.lit(rule_mask(rule)).cast("long")


def _measure_text(text: Column) -> Column:
    # Normalize whitespace first, since splitting on one literal character skips the regex engine.
    normalized = reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(" ")),
        _CONTROL_WHITESPACE,
        text,
    )
    words = F.array_remove(F.split(normalized, " "), "")
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
    collapsed_text = F.regexp_replace(text, "[a-z][a-z ]*+", "a")
    parts = F.struct(
        collapsed_text.alias("skeleton"), words.alias("words"), lines.alias("lines")
    )
    return let(
        parts,
        lambda bound: _build_metrics_struct(bound.skeleton, bound.words, bound.lines),
    )


def _build_metrics_struct(
    collapsed_text: Column, words: Column, lines: Column
) -> Column:
    """Build the struct of quality metrics for a text.

    ``collapsed_text`` is the text with each run of a-z words replaced by a single letter. It is
    much shorter and gives the same result for any pattern that counts other characters.
    """

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(collapsed_text, F.lit(pattern))

    word_chars = F.length(F.concat_ws("", words))
    counts = {
        "n_words": F.size(words),
        "word_chars": word_chars,
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": let(_window_hashes(words), _count_words_in_repeated_windows),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_letters": word_chars
        - count_matches(rf"[^\p{{L}}{WHITESPACE_CHARS}\p{{M}}]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_broken_chars": count_matches(r"[\x00-\x08\x0E-\x1F�]"),
        "n_lines": F.size(lines),
        "n_sentence_lines": count_matches("[.!?\"'”»。！？]" + _LINE_END),
        "n_bullet_lines": count_matches(_LINE_START + "[-*•‣◦]"),
        "n_ellipsis_lines": count_matches(r"[.…](?<=\.\.\.|…)" + _LINE_END),
    }
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _window_hashes(words: Column) -> Column:
    """Return a 64-bit hash of each sliding window of words, computed from the word hashes."""

    def hash_windows(word_hashes: Column) -> Column:
        def hash_window(first_hash: Column, i: Column) -> Column:
            return F.xxhash64(
                first_hash,
                *(word_hashes[i + offset] for offset in range(1, REPEAT_WINDOW)),
            )

        n_windows = F.greatest(F.size(word_hashes) - REPEAT_WINDOW + 1, F.lit(0))
        return F.transform(F.slice(word_hashes, 1, n_windows), hash_window)

    return let(F.transform(words, lambda word: F.xxhash64(word)), hash_windows)


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Count the words covered by windows that occur more than once.

    Sorting makes duplicate windows adjacent. Most texts have no duplicates and skip the sort.
    """

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window.hash.isin(
                F.get(sorted_windows, i - 1).hash, F.get(sorted_windows, i + 1).hash
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        width = F.lit(REPEAT_WINDOW)
        return total(
            F.transform(
                starts, lambda start, i: F.least(F.get(starts, i + 1) - start, width)
            )
        )

    indexed = F.transform(
        windows, lambda hash, i: F.struct(hash.alias("hash"), i.alias("start"))
    )
    n_covered = let(
        let(F.sort_array(indexed), find_duplicate_starts), count_covered_words
    )
    return F.when(
        F.size(F.array_distinct(windows)) < F.size(windows), n_covered
    ).otherwise(0)
