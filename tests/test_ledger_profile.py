"""Per-upload cleaning and profiles, each compared with its SQL statement."""

import pytest
from pyspark.sql import functions as F

from chartprep.plans import ledger_charts as L
from chartprep.plans import ledger_profile as P
from chartprep.sources.tables import PIECE_ROWS
from chartprep.streaming.jobs import LEDGER_SCHEMA
from tests.compare import assert_same

CASES = [
    (P.ledger_promotion_votes, P.LEDGER_PROMOTION_VOTES_SQL, ["upload_id", "column_name"]),
    (P.ledger_cleaning, P.LEDGER_CLEANING_SQL, ["upload_id", "row_no"]),
    (P.amount_parsing, P.AMOUNT_PARSING_SQL, ["upload_id", "row_no"]),
    (P.dataset_preview, P.DATASET_PREVIEW_SQL, ["upload_id", "row_no"]),
    (P.table_shape, P.TABLE_SHAPE_SQL, ["upload_id"]),
    (P.column_types, P.COLUMN_TYPES_SQL, ["upload_id", "column_name"]),
    (P.numeric_summary, P.NUMERIC_SUMMARY_SQL, ["upload_id", "column_name"]),
    (P.datetime_summary, P.DATETIME_SUMMARY_SQL, ["upload_id"]),
    (P.categorical_summary, P.CATEGORICAL_SUMMARY_SQL, ["upload_id", "column_name"]),
    (P.missing_values, P.MISSING_VALUES_SQL, ["upload_id", "column_name"]),
    (P.column_cardinality, P.COLUMN_CARDINALITY_SQL, ["upload_id", "column_name"]),
    (P.filter_value_options, P.FILTER_VALUE_OPTIONS_SQL, ["upload_id", "column_name", "value"]),
    (L.horizontal_bar_chart, P.HORIZONTAL_BAR_CHART_SQL, ["x"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd, job, sql, key):
    assert_same(job(spark, odd), odd, sql, key, rel=1e-8)


def test_chart_eligibility_matches_sql(spark, odd):
    assert_same(P.chart_eligibility(spark, odd), odd, P.CHART_ELIGIBILITY_SQL, ["upload_id", "chart", "slot", "column_name"])


def test_rows_of_one_large_upload_are_cleaned_by_several_tasks(spark):
    # Made up for the test: one upload whose row numbers span sixteen pieces, each row twice.
    rows = [(7, k * PIECE_ROWS // 4, None, None, "north", "web", None, "b", "$1" if k else "tbd", "half", k, k / 2, True, None) for k in range(64)] * 2
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        cleaned = P.clean_rows(spark.createDataFrame(rows, LEDGER_SCHEMA))
        tasks = cleaned.groupBy(F.spark_partition_id().alias("task")).agg(F.count("*").alias("n"), F.count("amount").alias("parsed")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(tasks) > 1 and sum(t.n for t in tasks) == 64
    # The whole upload votes: 63 of 64 texts are numbers, also where a piece has the text that is not.
    assert sum(t.parsed for t in tasks) == 63
