from collections import Counter
from dataclasses import replace
from itertools import count

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, corpus, table, with_conflicting_columns
from tests.support import NO_BROADCAST, bag, settings
from zonelake.llm.corpus import DOCUMENTS_SCHEMA
from zonelake.llm.mixing import Mixture, mix_sources, build_mixing_plan

# Document count per (language, source) stratum. Each document has ten tokens.
SIZES = {
    ("en", "big"): 2000,
    ("en", "small"): 10,
    ("de", "big"): 100,
    ("en", "wiki"): 300,
}
MIXTURE = Mixture(
    domain_of_source={"wiki": "curated"}, lang_weights={"en": 3}, budget_tokens=4000
)


@pytest.fixture(scope="module")
def documents(spark):
    ids = count()
    rows = [
        (next(ids), "x" * 40, *stratum, 40)
        for stratum, n in SIZES.items()
        for _ in range(n)
    ]
    return table(spark, rows, DOCUMENTS_SCHEMA)


def collect_sampled_rows(documents, mixture):
    return (
        mix_sources(documents, mixture)
        .select("lang", "source", "doc_id", "epoch")
        .collect()
    )


@pytest.mark.parametrize(
    ("changes", "quotas"),
    [
        pytest.param({"budget_tokens": 400}, [75, 75, 50, 200], id="no shortage"),
        pytest.param({}, [1400, 100, 500, 2000], id="a sibling source makes up"),
        pytest.param(
            {"lang_weights": {"de": 9}}, [900, 100, 1000, 2000], id="a sibling language"
        ),
        pytest.param(
            {"budget_tokens": 10_000}, [5900, 100, 1000, 3000], id="another domain"
        ),
        pytest.param(
            {"budget_tokens": 10**9}, [20_000, 100, 1000, 3000], id="all run dry"
        ),
        pytest.param(
            {"max_epochs": 2.5}, [1250, 250, 500, 2000], id="repeats come first"
        ),
        pytest.param(
            {"source_weights": {"big": 0}}, [None, 100, None, 3000], id="left out"
        ),
    ],
)
def test_quotas_match_hand_computed_values(documents, changes, quotas):
    plan = build_mixing_plan(documents, replace(MIXTURE, **changes)).collect()
    quota_by_stratum = {(row.lang, row.source): row.quota for row in plan}
    assert [quota_by_stratum.get(stratum) for stratum in SIZES] == quotas


@pytest.mark.parametrize("joins", [{}, NO_BROADCAST])
def test_source_quotas_are_filled_with_full_epochs_first(spark, documents, joins):
    with settings(spark, joins):
        rows = collect_sampled_rows(documents, replace(MIXTURE, max_epochs=2.5))
    assert len(set(rows)) == len(rows)
    assert Counter(row[:2] for row in rows) == dict(zip(SIZES, [125, 25, 50, 200]))
    assert Counter(row.epoch for row in rows if row.source == "small") == {
        0: 10,
        1: 10,
        2: 5,
    }


def test_samples_are_deterministic_per_seed_and_nested_across_budgets(documents):
    baseline = set(collect_sampled_rows(documents, MIXTURE))
    assert baseline == set(collect_sampled_rows(documents.repartition(7), MIXTURE))
    assert baseline < set(
        collect_sampled_rows(documents, replace(MIXTURE, budget_tokens=5000))
    )
    assert baseline != set(collect_sampled_rows(documents, replace(MIXTURE, seed=1)))


def test_variable_length_documents_meet_quota_within_half_a_document(documents):
    token_count = F.col("doc_id") % 50 + 1
    totals_df = (
        mix_sources(documents, MIXTURE, token_count)
        .groupBy("lang", "source")
        .sum("n_tokens")
    )
    totals_with_quotas = totals_df.join(
        build_mixing_plan(documents, MIXTURE, token_count), ["lang", "source"]
    ).collect()
    assert [
        abs(row["sum(n_tokens)"] - row.quota) <= 25 for row in totals_with_quotas
    ] == [True] * 4


def test_handles_nulls_duplicate_rows_long_texts_and_extra_columns(spark):
    rows = [
        (i % 4 or None, text, None, None, None)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    documents = with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    mixed_df = mix_sources(documents.withColumn("epoch", F.lit("own")), Mixture())
    assert mixed_df.columns == [*documents.columns, "epoch", "domain", "n_tokens"]
    assert bag(mixed_df.drop("n_tokens")) == bag(
        documents.where("text <> ''").selectExpr("*", "0", "'general'")
    )


def test_empty_input_zero_budget_and_negative_weight(spark, documents):
    assert mix_sources(corpus(spark, []), Mixture()).isEmpty()
    assert mix_sources(documents, Mixture(budget_tokens=0)).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        Mixture(lang_weights={"en": -1})
