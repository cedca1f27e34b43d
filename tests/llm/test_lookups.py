"""Tests for joining findings back to documents."""

import pytest
from pyspark.sql import functions as F

from ordersieve.llm.lookups import join_findings
from ordersieve.sources.tables import create_literal_df
from tests.compare import assert_same_rows


def test_skewed_join_key_is_spread_across_partitions(
    spark, no_broadcast, all_partitions
):
    documents = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'copy', string(id)) AS text"
    )
    findings = create_literal_df(spark, [("copy", 7)], "text string, item_id long")
    joined = join_findings(documents, F.col("text"), findings, "left")
    partition_counts = joined.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.count("item_id").alias("found")
    )
    max_partition_rows, match_count = partition_counts.agg(
        F.max("rows"), F.sum("found")
    ).first()
    assert max_partition_rows < 7_500 and match_count == 10_000


@pytest.mark.parametrize(("how", "ids"), [("semi", [1, None]), ("anti", [2])])
def test_preserves_columns_of_any_name_and_type(spark, no_broadcast, how, ids):
    edge_case_columns = {
        name: F.lit("mine")
        for name in ("row", "key", "details", "_salt", "_key_hash", "a.b")
    }
    documents = create_literal_df(
        spark, [(1, "a"), (2, "b"), (None, None)], "doc_id long, text string"
    )
    documents = documents.withColumns(
        edge_case_columns | {"tags": F.create_map(F.lit("k"), F.lit(1))}
    )
    joined = join_findings(
        documents,
        F.col("doc_id"),
        create_literal_df(spark, [(1,), (None,)], "doc_id long"),
        how,
    )
    assert joined.dtypes == documents.dtypes
    assert_same_rows(
        joined.select("doc_id", "_salt", "key"),
        [(doc_id, "mine", "mine") for doc_id in ids],
    )


def test_supports_documents_with_only_a_text_column(spark, no_broadcast):
    documents, findings = (
        create_literal_df(spark, zip(texts), "text string") for texts in ("aab", "b")
    )
    assert_same_rows(
        join_findings(documents, F.col("text"), findings, "anti"), [("a",), ("a",)]
    )
