from collections import defaultdict

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import NO_BROADCAST, bag, collect_sorted_column, settings
from zonelake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates


def brute_force_exact_duplicates(texts):
    ids_by_text = defaultdict(list)
    for doc_id, text in enumerate(texts):
        ids_by_text[text or ""].append(doc_id)
    return [
        (doc_id, ids[-1], len(ids), doc_id == ids[-1])
        for ids in ids_by_text.values()
        for doc_id in ids
    ]


@pytest.mark.parametrize("joins", [{}, NO_BROADCAST])
def test_groups_match_brute_force_on_skewed_data(spark, joins):
    prefix = generate_prose(1, 200)
    similar_texts = [
        prefix + "a",
        prefix + "b",
        prefix + "a",
        "Case",
        "case",
        "case ",
        "ab",
        "ba",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *similar_texts,
        *["hot"] * 300,
        *(generate_prose(i, 9) for i in range(600)),
    ]
    expected = brute_force_exact_duplicates(texts)
    with settings(spark, joins):
        assert bag(find_exact_duplicates(corpus(spark, texts))) == bag(expected)
        retained_ids = collect_sorted_column(
            drop_exact_duplicates(corpus(spark, texts)), "doc_id"
        )
    assert retained_ids == sorted(doc_id for doc_id, *_, is_kept in expected if is_kept)


def test_handles_duplicate_rows_and_null_ids(spark):
    documents = corpus(
        spark, ["a", "a", "a", "b", "b", "c"], ids=[1, 1, None, None, None, 1]
    )
    assert bag(find_exact_duplicates(documents)) == {
        (1, 1, 3, True): 2,
        (None, 1, 3, False): 1,
        (None, None, 2, True): 2,
        (1, 1, 1, True): 1,
    }
    deduplicated_df = drop_exact_duplicates(documents).select("doc_id", "text")
    assert bag(deduplicated_df) == bag([(1, "a"), (None, "b"), (1, "c")])


def test_preserves_extra_columns_with_conflicting_names(spark):
    documents = with_conflicting_columns(corpus(spark, ["a", "a", "b"]))
    deduplicated_df = drop_exact_duplicates(documents)
    assert deduplicated_df.dtypes == documents.dtypes
    assert bag(deduplicated_df) == bag(documents.where("doc_id > 0"))
    assert collect_by_id(find_exact_duplicates(documents, carry=["digest"]))[0] == (
        0,
        1,
        2,
        False,
        "own",
    )


def test_empty_input(spark):
    assert find_exact_duplicates(corpus(spark, [])).isEmpty()
    assert drop_exact_duplicates(corpus(spark, [])).isEmpty()
