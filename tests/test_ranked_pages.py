"""Pages of a stored ranking against the whole order, and which parts they read."""

import re

from pyspark.sql import functions as F

from caremart.sources.ranked import kept_ranking, ranked_page, ranked_rows, store_ranked


def order():
    return [F.col("m").desc_nulls_last(), F.col("k").asc()]


def test_every_page_reads_only_its_parts(spark, scratch, capsys):
    # Made-up measures with many ties, a third of them NULL.
    df = spark.range(1005).select(F.when(F.col("id") % 3 > 0, F.col("id") % 5).alias("m"), F.col("id").alias("k"))
    store_ranked(df, order(), f"{scratch}/ranking", 16)
    want = [tuple(r) for r in df.orderBy(*order()).collect()]
    for number in (1, 2, 50, 101):
        page = ranked_page(spark, f"{scratch}/ranking", df.schema, order(), number)
        first = (number - 1) * 10
        assert [tuple(r) for r in page.orderBy("rank").collect()] == [
            (*row, first + k, 1005) for k, row in enumerate(want[first:first + 10], 1)]
        page.explain()
        parts = re.search(r"PartitionFilters: \[.*?part#\d+ (?:IN \(([^)]*)\)|= (\d+))", capsys.readouterr().out)
        assert len((parts[1] or parts[2]).split(",")) <= 2
    assert ranked_page(spark, f"{scratch}/ranking", df.schema, order(), 102).collect() == []


def test_an_empty_ranking_has_no_pages(spark, scratch):
    empty = spark.createDataFrame([], "m int, k int")
    store_ranked(empty, order(), f"{scratch}/ranking", 4)
    assert ranked_rows(spark, f"{scratch}/ranking") == 0
    assert ranked_page(spark, f"{scratch}/ranking", empty.schema, order()).collect() == []


def test_a_ranking_is_stored_once(spark, scratch):
    df = spark.range(20).select(F.col("id").alias("m"), F.col("id").alias("k"))
    first = kept_ranking(df, order(), f"{scratch}/names/ranking", 2)
    assert kept_ranking(df.limit(0), order(), f"{scratch}/names/ranking", 2) == first
    assert ranked_rows(spark, first) == 20
