"""Small operators on rows made up for the tests."""

import pytest

from caremart.operators import reports
from caremart.sources.warehouse import table_preview


def test_swapped_measures_and_tables_without_snapshots(spark):
    rows = spark.createDataFrame([(1, 2)], "doctor_count int, consultation_count int")
    assert tuple(reports.swap_measures(rows, True).first()) == (2, 1) and reports.swap_measures(rows) is rows
    assert reports.at_dt(rows).count() == 1


def test_an_unknown_chart_is_an_error(spark):
    with pytest.raises(ValueError, match="no chart"):
        reports.chart_table({}, "weather")


def test_previews_hold_at_most_the_limit(spark):
    assert table_preview(spark.range(80), 50).count() == 50 and table_preview(spark.range(3)).count() == 3
