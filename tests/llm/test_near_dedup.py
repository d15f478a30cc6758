import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD,
    collect_by_id,
    corpus,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import NO_BROADCAST, bag, settings
from zonelake.llm import near_dedup
from zonelake.llm.bag_minhash import (
    Multisets,
    MultisetIntersections,
    build_shingle_multisets,
    compute_signatures,
)
from zonelake.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from zonelake.llm.prefix_filter import linkable_groups
from zonelake.llm.queries import near_duplicate_classes


def count_shingles(text):
    words = WORD.findall((text or "").lower())
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def brute_force_clusters(texts):
    """Compute each document's cluster by comparing all pairs that share a shingle."""
    multisets = {doc_id: count_shingles(text) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, shingles in multisets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    clusters = {doc_id: {doc_id} for doc_id in texts}
    candidate_groups = set(map(tuple, inverted_index.values()))
    for a, b in {pair for ids in candidate_groups for pair in combinations(ids, 2)}:
        intersection_size = sum(
            min(multisets[a][shingle], multisets[b][shingle])
            for shingle in multisets[a].keys() & multisets[b].keys()
        )
        if 5 * intersection_size >= 4 * (
            multisets[a].total() + multisets[b].total() - intersection_size
        ):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, min(ids), len(ids), doc_id == min(ids))
        for doc_id, ids in clusters.items()
    ]


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ([1, 1, 1, 0], [0, 1, 1, 1]),
        ([5], [4]),
        ([3, 7, 1], [6, 5, 2]),
        ([1_000_000, 3], [700_001, 90_000]),
        ([1] * 3000, [1] * 2000 + [2] * 1000),
    ],
)
def test_minhash_collision_rate_matches_weighted_jaccard_similarity(left, right):
    weights, n_trials, n_hashes = np.array([left, right]), 200, 160
    elements = np.arange(n_trials * len(left), dtype=np.uint64).reshape(n_trials, 1, -1)
    elements, weights = (
        a.reshape(-1, len(left)) for a in np.broadcast_arrays(elements, weights)
    )
    offsets = np.concatenate([[0], (weights > 0).sum(axis=1).cumsum()])
    signatures = compute_signatures(
        Multisets(offsets, elements[weights > 0], weights[weights > 0]), n_hashes
    )

    collision_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    similarity = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    binomial_std = np.sqrt(similarity * (1 - similarity) / n_hashes)
    assert collision_rates.mean() == pytest.approx(
        similarity, abs=4 * binomial_std / n_trials**0.5
    )
    assert collision_rates.std() == pytest.approx(binomial_std, rel=0.2)


def test_multisets_and_signatures_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a b c d e " * 9,
        "A b c d e " * 7,
    ]
    batched_multisets = build_shingle_multisets(pa.array(texts), 5)
    unbatched_signatures = [
        compute_signatures(build_shingle_multisets(pa.array([text]), 5), 16)[0]
        for text in texts
    ]
    assert np.array_equal(
        compute_signatures(batched_multisets, 16), unbatched_signatures
    )
    assert batched_multisets.total_weights().tolist() == [
        count_shingles(text).total() for text in texts
    ]


def test_multiset_intersection_sizes_match_brute_force():
    texts = [generate_prose(seed, 30 * seed, vocabulary=3) for seed in range(1, 13)] + [
        "alone"
    ]
    block_ids = np.arange(len(texts)) // 4
    pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if block_ids[a] == block_ids[b]
    ]
    intersections = MultisetIntersections(
        build_shingle_multisets(pa.array(texts), 5), np.diff(block_ids, prepend=-1) > 0
    )
    expected = [
        (count_shingles(texts[a]) & count_shingles(texts[b])).total() for a, b in pairs
    ]
    assert intersections.between(*np.transpose(pairs)).tolist() == expected


@pytest.mark.parametrize(("block_rows", "joins"), [(512, {}), (8, NO_BROADCAST)])
def test_clusters_match_brute_force_when_groups_span_blocks(spark, block_rows, joins):
    base_text = generate_prose("base", 200)
    words = generate_prose("chain", 500).split()
    texts = [
        *EDGE_CASE_TEXTS,
        apply_random_edits(EDGE_CASE_TEXTS[-1], 50, 0),
        *[base_text] * 40,
        *(apply_random_edits(base_text, seed % 8, seed) for seed in range(100)),
        *(" ".join(words[start : start + 100]) for start in range(0, 400, 10)),
        *(generate_prose(seed, 80) for seed in range(60)),
    ]
    random.Random(5).shuffle(texts)
    with settings(spark, joins):
        result = bag(find_near_duplicates(corpus(spark, texts), block_rows=block_rows))
    assert result == bag(brute_force_clusters(dict(enumerate(texts))))


def generate_templated_pages(n_pages):
    """Generate pages that are 70% to 87% shared boilerplate: similar, but not near-duplicates."""
    template = generate_prose("template", 200)
    return [
        f"{template} {generate_prose(page, 30 + page % 50)}" for page in range(n_pages)
    ]


def collect_groups(spark, texts):
    nodes_df = corpus(spark, texts).selectExpr(
        "doc_id AS node", "coalesce(text, '') AS payload"
    )
    groups = defaultdict(list)
    for row in (
        linkable_groups(nodes_df.select("node"), nodes_df, 5, 0.8)
        .sort("node")
        .collect()
    ):
        groups[row.group].append(row.node)
    return list(groups.values())


def test_prefix_filter_groups_only_candidate_duplicates(spark):
    pages = generate_templated_pages(300)
    words = generate_prose(6, 104).split()
    passage = generate_prose("song", 30) + " "
    threshold_pair = [" ".join(words[::-1]), " ".join(words[:19:-1])]
    near_duplicates = [
        *threshold_pair,
        passage * 9,
        passage * 8,
        None,
        " ",
        apply_random_edits(pages[0], 1, 0),
    ]
    assert collect_groups(spark, near_duplicates + pages) == [
        [0, 1],
        [2, 3],
        [4, 5],
        [6, 7],
    ]
    assert collect_groups(spark, pages) == []


def test_splits_oversized_group_of_templated_pages_without_losing_matches(
    spark, monkeypatch
):
    pages = generate_templated_pages(240)
    texts = [
        *pages,
        *(apply_random_edits(pages[seed], 1 + seed % 7, seed) for seed in range(40)),
        *(" ".join(pages[seed].split()[: 212 + seed]) for seed in range(12)),
    ]
    node_counts = []

    def spy_linkable_groups(nodes_df, *args):
        node_counts.append(nodes_df.count())
        return linkable_groups(nodes_df, *args)

    monkeypatch.setattr(near_dedup, "linkable_groups", spy_linkable_groups)
    result = bag(find_near_duplicates(corpus(spark, texts), block_rows=2))
    assert result == bag(brute_force_clusters(dict(enumerate(texts))))
    assert node_counts and min(node_counts) > 100


def test_threshold_is_inclusive_and_similarity_uses_shingle_counts(spark):
    words = generate_prose(6, 104).split()
    passage = generate_prose(7, 30) + " "
    texts = [
        " ".join(words),
        " ".join(words[:84]),
        " ".join(words[21:]),
        passage * 2,
        passage * 9,
    ]
    clusters = collect_by_id(find_near_duplicates(corpus(spark, texts)))
    assert [clusters[doc_id].class_id for doc_id in range(5)] == [0, 0, 2, 3, 4]
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0)


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    text = generate_prose(8, 100)
    texts = [text, text, apply_random_edits(text, 1, 0), text, "other", "lone"]
    ids = [1, 1, 2, None, 2, None]
    documents = with_conflicting_columns(corpus(spark, texts, ids))
    assert bag(find_near_duplicates(documents)) == {
        (1, 1, 4, True): 2,
        (2, 1, 4, False): 1,
        (None, 1, 4, False): 1,
        (2, 2, 1, True): 1,
        (None, None, 1, True): 1,
    }
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.dtypes == documents.dtypes
    assert bag(deduplicated_df) == bag(
        documents.where("doc_id = 1 OR text IN ('other', 'lone')")
    )


@pytest.mark.parametrize("texts", [[], ["alone"]])
def test_empty_or_single_document_input(spark, texts):
    assert drop_near_duplicates(corpus(spark, texts)).count() == len(texts)
    assert find_near_duplicates(corpus(spark, texts)).where("kept").count() == len(
        texts
    )


def test_sample_clusters_match_brute_force(spark, sample_dir, sample_texts):
    assert bag(near_duplicate_classes(spark, sample_dir)) == bag(
        brute_force_clusters(sample_texts)
    )
