"""Chart tables over the whole ledger, each compared with its SQL statement."""

import pytest

from chartprep.plans import ledger_charts as L
from tests.compare import assert_same

CASES = [
    (L.bar_chart_mean, L.BAR_CHART_MEAN_SQL, ["x"]),
    (L.bar_chart_sum, L.BAR_CHART_SUM_SQL, ["x"]),
    (L.bar_chart_median, L.BAR_CHART_MEDIAN_SQL, ["x"]),
    (L.bar_chart_count, L.BAR_CHART_COUNT_SQL, ["x"]),
    (L.bar_chart_sorted, L.BAR_CHART_SORTED_SQL, ["x"]),
    (L.flagship_bar_chart, L.FLAGSHIP_BAR_CHART_SQL, ["x"]),
    (L.per_upload_bar_mean, L.PER_UPLOAD_BAR_MEAN_SQL, ["upload_id", "x"]),
    (L.multiple_bar_chart, L.MULTIPLE_BAR_CHART_SQL, ["x", "hue"]),
    (L.stacked_bar_sum, L.STACKED_BAR_SUM_SQL, ["x", "hue"]),
    (L.stacked_bar_mean, L.STACKED_BAR_MEAN_SQL, ["x", "hue"]),
    (L.stacked_segment_offsets, L.STACKED_SEGMENT_OFFSETS_SQL, ["x", "hue"]),
    (L.line_chart, L.LINE_CHART_SQL, ["x"]),
    (L.line_chart_by_hue, L.LINE_CHART_BY_HUE_SQL, ["hue", "x"]),
    (L.pie_chart, L.PIE_CHART_SQL, ["x"]),
    (L.pie_chart_filtered, L.PIE_CHART_FILTERED_SQL, ["x"]),
    (L.nested_pie_chart, L.NESTED_PIE_CHART_SQL, ["level", "x", "hue"]),
    (L.value_labels, L.VALUE_LABELS_SQL, ["value"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd, job, sql, key):
    assert_same(job(spark, odd), odd, sql, key)


@pytest.mark.parametrize("job,sql,key", CASES[:6], ids=[c[0].__name__ for c in CASES[:6]])
def test_matches_sql_at_sf001(spark, sf001, job, sql, key):
    assert_same(job(spark, sf001), sf001, sql, key)
