import random
from collections import Counter
from dataclasses import replace
from unicodedata import category

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD,
    collect_by_id,
    corpus,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import bag, collect_sorted_column, get_physical_plan
from zonelake.llm.quality import (
    BASE_POLICY,
    RULES,
    STANDARD_POLICY,
    STRICT_POLICY,
    compute_rule_ablations,
    apply_policy,
    drop_low_quality,
    compute_quality_metrics,
    rule_mask,
)
from zonelake.llm.queries import quality_verdicts

VALID_TEXT = generate_prose(0, 200)
LINES = VALID_TEXT.split("\n")

# Each text is constructed to fail exactly one rule.
FAILING_TEXT_BY_RULE = {
    "too_few_words": generate_prose(1, 19),
    "repeated_passages": f"{VALID_TEXT} {generate_prose(2, 60)} {generate_prose(2, 60)}",
    "repeated_lines": VALID_TEXT
    + "".join(f"\nNext.\n{generate_prose(i, 4)}\nTop." for i in range(12)),
    "many_symbols": VALID_TEXT.replace("a ", "a## "),
    "shouting": VALID_TEXT.upper(),
    "few_letters": VALID_TEXT.replace(" ", "1234 "),
    "small_vocabulary": generate_prose(3, 200, vocabulary=12),
    "broken_encoding": VALID_TEXT.replace("é", "�"),
    "odd_word_length": VALID_TEXT.replace(" ", "mmmmmmmm "),
    "few_sentences": VALID_TEXT.replace(".", ""),
    "bullet_list": "\n".join(f" • {line}" for line in LINES),
    "trailing_off": VALID_TEXT.replace(".", "... "),
}


def base_measurements(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_base_metrics_match_brute_force(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "#\n", " "], k=n)) for n in range(0, 400, 7)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *FAILING_TEXT_BY_RULE.values(),
        *random_texts,
        "w " * 8,
        "w " * 9,
        "w " * 50_000,
    ]
    metrics = collect_by_id(compute_quality_metrics(corpus(spark, texts)))
    assert [metrics[doc_id][1:6] for doc_id in range(len(texts))] == list(
        map(base_measurements, texts)
    )


def test_line_prefix_and_suffix_counts_match_brute_force(spark):
    def count_line_types(text):
        lines = [line.strip(" \t\r") for line in text.split("\n")]
        return (
            sum(line.endswith((".", "”")) for line in lines),
            sum(line.startswith(("-", "•")) for line in lines),
            sum(line.endswith(("...", "…")) for line in lines),
        )

    rng = random.Random(2)
    fragments = [*"a.”…-• \t\r\n\n\f\x85\u2028", "..."]
    texts = ["".join(rng.choices(fragments, k=n)) for n in range(300)]
    texts += ["." * 200_000 + "a", "." + " " * 200_000 + "a"]
    columns = "n_sentence_lines", "n_bullet_lines", "n_ellipsis_lines"
    counts = collect_by_id(
        compute_quality_metrics(corpus(spark, texts)).select("doc_id", *columns)
    )
    assert [counts[doc_id][1:] for doc_id in range(len(texts))] == list(
        map(count_line_types, texts)
    )


def test_letter_and_uppercase_counts_match_unicode_categories(spark):
    texts = [*EDGE_CASE_TEXTS, *FAILING_TEXT_BY_RULE.values(), "aB c\u0301d É1e ß"]
    metrics = collect_by_id(compute_quality_metrics(corpus(spark, texts)))
    for doc_id, text in enumerate(texts):
        categories = list(map(category, text or ""))
        assert metrics[doc_id].n_letters == sum(code[0] in "LM" for code in categories)
        assert metrics[doc_id].n_capitals == categories.count("Lu")


def test_each_rule_sets_its_own_bit(spark):
    metrics = collect_by_id(
        compute_quality_metrics(
            corpus(spark, [*FAILING_TEXT_BY_RULE.values(), VALID_TEXT])
        )
    )
    assert list(FAILING_TEXT_BY_RULE) == list(RULES)
    assert [row.failure_bits for _, row in sorted(metrics.items())] == [
        *map(rule_mask, RULES),
        0,
    ]


def test_stricter_policies_keep_fewer_documents(spark):
    two_failure_text = FAILING_TEXT_BY_RULE["bullet_list"].replace(".", "")
    texts = [
        VALID_TEXT,
        FAILING_TEXT_BY_RULE["bullet_list"],
        two_failure_text,
        FAILING_TEXT_BY_RULE["shouting"],
        None,
    ]
    metrics_df = compute_quality_metrics(corpus(spark, texts))
    kept_ids = [
        collect_sorted_column(apply_policy(metrics_df, policy).where("kept"), "doc_id")
        for policy in (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)
    ]
    assert kept_ids == [[0, 1, 2, 3], [0, 1], [0]]
    with pytest.raises(ValueError, match="no such rules"):
        rule_mask("unknown")


def test_ablations_match_reapplying_policy_without_each_rule(spark):
    texts = [
        *FAILING_TEXT_BY_RULE.values(),
        FAILING_TEXT_BY_RULE["many_symbols"].upper(),
        VALID_TEXT,
        VALID_TEXT.upper(),
    ]
    metrics_df = compute_quality_metrics(corpus(spark, texts))
    metrics = metrics_df.collect()
    for rule, ablation in collect_by_id(
        compute_rule_ablations(metrics_df, STRICT_POLICY), "rule"
    ).items():
        regained_word_counts = [
            row.n_words for row in metrics if row.failure_bits == rule_mask(rule)
        ]
        n_failing = sum(row.failure_bits & rule_mask(rule) > 0 for row in metrics)
        assert ablation[1:] == (
            n_failing,
            len(regained_word_counts),
            sum(regained_word_counts),
        )

    ablated_policy = replace(
        STANDARD_POLICY, required=STANDARD_POLICY.required & ~rule_mask("shouting")
    )
    n_kept = [
        apply_policy(metrics_df, policy).where("kept").count()
        for policy in (ablated_policy, STANDARD_POLICY)
    ]
    assert (
        collect_by_id(compute_rule_ablations(metrics_df), "rule")["shouting"].n_regained
        == n_kept[0] - n_kept[1]
        == 2
    )


def test_filter_preserves_columns_and_computes_metrics_once_without_shuffle(
    spark, tmp_path
):
    texts = [VALID_TEXT, VALID_TEXT, VALID_TEXT, "short"]
    with_conflicting_columns(corpus(spark, texts, [1, 1, None, 2])).write.parquet(
        f"{tmp_path}/d"
    )
    documents_df = spark.read.parquet(f"{tmp_path}/d")
    filtered_df = drop_low_quality(documents_df)
    assert get_physical_plan(filtered_df).count(
        "regexp_extract_all"
    ) == get_physical_plan(compute_quality_metrics(documents_df)).count(
        "regexp_extract_all"
    )
    assert "Exchange" not in get_physical_plan(filtered_df)
    assert filtered_df.dtypes == documents_df.dtypes
    assert bag(filtered_df) == bag(documents_df.where("text <> 'short'"))


def test_empty_corpus_returns_empty_results(spark):
    assert drop_low_quality(corpus(spark, [])).isEmpty()
    assert compute_rule_ablations(compute_quality_metrics(corpus(spark, []))).isEmpty()


def test_quality_verdicts_match_sample_labels(spark, sample_dir, sample_texts):
    verdicts = collect_by_id(quality_verdicts(spark, sample_dir))
    for doc_id, text in sample_texts.items():
        n_words, *_, n_repeated = expected_metrics = base_measurements(text)
        assert verdicts[doc_id][1:7] == (
            *expected_metrics,
            n_words < 20 or n_repeated > 0.3 * n_words,
        )
        assert not (verdicts[doc_id].base_failed and verdicts[doc_id].kept)

    labels = spark.read.parquet(f"{sample_dir}/labels.parquet").collect()
    eval_labels = [label for label in labels if not verdicts[label.doc_id].base_failed]
    n_correct = sum(
        verdicts[label.doc_id].kept == label.quality for label in eval_labels
    )
    assert n_correct > 0.99 * len(eval_labels)
