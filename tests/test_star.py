import pytest
from pyspark.sql import functions as F

from tests.support import (
    NO_BROADCAST,
    assert_matches_sql,
    bag,
    claim,
    collect_sorted_column,
    with_read_counter,
    drug,
    create_df,
    prescriber,
    settings,
)
from zonelake.analytics import sql, star
from zonelake.analytics.queries import claims_star_schema
from zonelake.tables import PRODUCT_KEY, RAW_CLAIMS, RAW_DRUG, RAW_PRESCRIBER


def test_denormalized_facts_match_sql_and_surrogate_keys_are_one_to_one(
    spark, source_dir
):
    facts_df = claims_star_schema(spark, source_dir)
    denormalized_df = facts_df.drop("product_key", "prescriber_key")
    assert_matches_sql(denormalized_df, source_dir, sql.DENORMALIZED_CLAIMS)
    for surrogate_key, natural_key in (
        ("product_key", PRODUCT_KEY),
        ("prescriber_key", ["presc_id"]),
    ):
        pairs = facts_df.select(surrogate_key, *natural_key).distinct().collect()
        assert sorted(pair[0] for pair in pairs) == list(range(1, len(pairs) + 1))
        assert len({pair[1:] for pair in pairs}) == len(pairs)


def test_incremental_load_is_idempotent_with_stable_increasing_keys(spark, lake):
    listings = create_df(spark, RAW_DRUG, [drug(1)]), create_df(
        spark, RAW_PRESCRIBER, [prescriber(1)]
    )
    first_batch = [claim(5, prscrbr_npi=7)]
    second_batch = [
        claim(2, brnd_name=None),
        claim(9),
        claim(10, brnd_name=None, prscrbr_npi=7),
    ]
    batches = (
        create_df(spark, RAW_CLAIMS, rows)
        for rows in (first_batch, second_batch, first_batch + second_batch)
    )
    assert [
        star.load_star_increment(lake, batch_df, *listings) for batch_df in batches
    ] == [1, 3, 0]
    columns = "id", "product_key", "prescriber_key", "drug_type", "presc_city"
    assert bag(star.read_denormalized_facts(lake).select(*columns)) == bag(
        [
            (5, 1, 1, "Non-antibiotic", None),
            (2, 2, 2, None, "Town"),
            (9, 1, 2, "Non-antibiotic", "Town"),
            (10, 2, 1, None, None),
        ]
    )


def load_star_batch(lake, batch_df):
    drugs_df = create_df(lake.spark, RAW_DRUG, [drug(1)])
    return star.load_star_increment(
        lake, batch_df, drugs_df, create_df(lake.spark, RAW_PRESCRIBER, [prescriber(1)])
    )


def test_initial_load_reads_batch_twice_and_splits_hot_key_across_tasks(spark, lake):
    rows = [claim(id, prscrbr_npi=0 if id % 4 else id) for id in range(2000)]
    batch_df, read_counter = with_read_counter(create_df(spark, RAW_CLAIMS, rows))
    with settings(
        spark, NO_BROADCAST | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert load_star_batch(lake, batch_df) == len(rows)
    rows_per_file_df = lake.read(star.CLAIM_FACTS).groupBy(F.input_file_name()).count()
    assert max(collect_sorted_column(rows_per_file_df, "count")) < len(rows) / 3
    assert read_counter.value == 2 * len(rows)


@pytest.mark.parametrize("joins", [{}, NO_BROADCAST])
def test_load_handles_null_natural_keys_duplicate_ids_and_empty_batch(
    spark, lake, joins
):
    null_keys = {"brnd_name": None, "gnrc_name": None, "prscrbr_npi": None}
    first_batch = [
        claim(1),
        claim(1),
        claim(None, **null_keys),
        claim(2, prscrbr_type=None),
    ]
    with settings(spark, joins):
        batches = (
            create_df(spark, RAW_CLAIMS, rows)
            for rows in (first_batch, [], first_batch)
        )
        assert [load_star_batch(lake, batch_df) for batch_df in batches] == [3, 0, 1]
        facts_df = star.read_denormalized_facts(lake).select(
            "id", "product_key", "prescriber_key", "presc_id"
        )
        assert bag(facts_df) == bag(2 * [(1, 2, 2, 1), (None, 1, 1, None)])
