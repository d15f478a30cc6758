"""Tests for secret scanning. All keys and passwords are fake; most come from a seeded generator."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    with_conflicting_columns,
)
from zonelake.llm.queries import document_secrets
from zonelake.llm.randomness import (
    ENCODINGS,
    combined_p_value,
    infer_encoding,
    run_randomness_tests,
)
from zonelake.llm.secret_scan import find_secrets

ASSIGNMENT = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
SECRET_PATTERNS = {
    "assign": (re.compile(ASSIGNMENT, re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]+"), 0, 24),
}


def brute_force(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def key(seed, encoding, length):
    return "".join(
        random.Random(f"{seed}{encoding}").choices(ENCODINGS[encoding], k=length)
    )


def collect_spans(spark, texts, *scan_args):
    results = collect_by_id(find_secrets(corpus(spark, texts), *scan_args))
    return [list(map(tuple, results[doc_id].spans)) for doc_id in range(len(texts))]


def test_pattern_spans_match_brute_force(spark):
    rng = random.Random(4)
    fragments = [
        "token",
        "API_Key",
        "ſecret",
        " : ",
        "AKIA",
        "X" * 8,
        "0a" * 6,
        *'="😀 \n',
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token : abcdefgh",
        "😀 passwd=hunter2 " * 3000,
        "\n".join(key(i, "hex", 32) for i in range(20_000)),
        *("".join(rng.choices(fragments, k=60)) for _ in range(400)),
    ]
    pattern_spans = [
        [span for span in spans if span[0] != "random"]
        for spans in collect_spans(spark, texts)
    ]
    assert pattern_spans == list(map(brute_force, texts))


def test_detects_random_keys_and_ignores_structured_strings(spark):
    keys = [key(i, f"base{base}", 32) for i in range(50) for base in (32, 36, 62, 64)]
    structured = [
        "AbstractSingletonProxyFactoryBean",
        "Donaudampfschifffahrtsgesellschaft",
        "/usr/local/share/applications/settings",
        "this_is_a_long_variable_name_2",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        "A1A1A1A1A1A1A1A1A1A1A1A1A1A1",
        "12345678901234567890123",
    ]
    spans = collect_spans(spark, [f"é {value}." for value in keys + structured])
    assert spans[: len(keys)].count([("random", 2, 34)]) >= 0.98 * len(keys)
    assert spans[len(keys) :] == [[]] * len(structured)


def test_random_span_is_added_only_when_no_pattern_covers_it(spark):
    secret = key(0, "base62", 30)
    assert collect_spans(spark, [f"token={secret} {secret}"]) == [
        [("assign", 0, 36), ("random", 37, 67)]
    ]


def test_significance_threshold_adapts_per_string_length(spark):
    keys = [key(i, "base62", 24) for i in range(300)]

    def count_detected_keys(repeats):
        structured = [f"aZ{i:04}" * repeats for i in range(3000)]
        return sum(map(len, collect_spans(spark, keys + structured, 0.2)[: len(keys)]))

    assert count_detected_keys(repeats=20) >= 290
    assert 210 <= count_detected_keys(repeats=4) <= 275


def test_randomness_tests_match_formulas_and_nominal_significance_level(spark):
    keys = [key(i, name, 40) for name in ENCODINGS for i in range(250)]
    text, encoding = F.col("text"), F.col("encoding")
    encodings_df = corpus(spark, keys).select(
        text, infer_encoding(text).alias("encoding")
    )
    p_values_df = encodings_df.dropna().withColumn(
        "tests", run_randomness_tests(text, encoding)
    )
    rows = p_values_df.withColumn("p", combined_p_value(F.col("tests"))).collect()
    assert 0.02 < sum(row.p < 0.05 for row in rows) / len(rows) < 0.08

    for row in rows:
        alphabet = ENCODINGS[row.encoding]
        k, centred = len(alphabet), [
            alphabet.index(c) - (len(alphabet) - 1) / 2 for c in row.text
        ]
        products = [a * b for a, b in zip(centred, centred[1:])]
        runs_deviation = max(
            abs(sum(product < 0 for product in products) - 19.5) - 0.5, 0
        )
        assert row.tests.runs == pytest.approx(
            math.erfc(runs_deviation / 19.5**0.5), abs=1e-6
        )
        z = abs(sum(products)) * 12 / (k * k - 1) / 39**0.5
        assert row.tests.serial == pytest.approx(math.erfc(z / 2**0.5), abs=1e-6)
        half_chi2 = (sum(n * n for n in Counter(row.text).values()) * k / 40 - 40) / 2
        terms = (
            half_chi2 ** (j + 0.5) / math.gamma(j + 1.5) for j in range(k // 2 - 1)
        )
        exact_p_value = math.erfc(half_chi2**0.5) + math.exp(-half_chi2) * sum(terms)
        assert row.tests.symbols == pytest.approx(exact_p_value, abs=1e-3)


def test_handles_duplicate_rows_null_ids_extra_columns_and_empty_corpus(spark):
    documents_df = with_conflicting_columns(
        corpus(spark, ["secret:abcdef"] * 3, [1, 1, None])
    )
    assert [row.spans for row in find_secrets(documents_df).collect()] == [
        [("assign", 0, 13)]
    ] * 3
    assert find_secrets(corpus(spark, [])).isEmpty()


def test_sample_counts_and_digests_match_brute_force(spark, sample_dir, sample_texts):
    results = collect_by_id(document_secrets(spark, sample_dir))
    for doc_id, text in sample_texts.items():
        spans = brute_force(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in SECRET_PATTERNS]
        assert results[doc_id][1:5] == (
            *counts,
            hashlib.sha256(",".join(serialized_spans).encode()).hexdigest(),
        )
        assert set(serialized_spans) <= set(results[doc_id].spans.split(","))
