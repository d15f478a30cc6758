import duckdb
import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, corpus
from tests.support import bag
from zonelake.llm import queries, sql

SQL_BY_QUERY = {
    queries.exact_duplicate_groups: sql.EXACT_DUPLICATE_GROUPS,
    queries.deduplicated_lines: sql.DEDUPLICATED_LINES,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample_dir, tmp_path, query):
    corpus(spark, EDGE_CASE_TEXTS[:-1] * 10 + EDGE_CASE_TEXTS).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for data_dir, glob_suffix in ((sample_dir, ""), (str(tmp_path), "/*.parquet")):
        with duckdb.connect() as connection:
            connection.execute(
                f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet{glob_suffix}'"
            )
            connection.execute(SQL_BY_QUERY[query])
            result_df = query(spark, data_dir)
            assert result_df.columns == [name for name, *_ in connection.description]
            assert bag(result_df) == bag(connection.fetchall())


@pytest.mark.parametrize(
    "query",
    [
        *SQL_BY_QUERY,
        queries.document_licences,
        queries.near_duplicate_classes,
        queries.packed_pieces,
        queries.quality_verdicts,
        queries.document_secrets,
        queries.document_token_counts,
        queries.mixed_documents,
    ],
    ids=lambda query: query.__name__,
)
def test_invalid_utf8_does_not_drop_documents(spark, tmp_path, query):
    # Deliberately append invalid UTF-8 bytes.
    corrupted_text = F.concat("text", F.unhex(F.lit("ff20c3")).cast("string"))
    documents_df = corpus(spark, ["one", "two"]).withColumn("text", corrupted_text)
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(collect_by_id(query(spark, str(tmp_path)))) == [0, 1]
