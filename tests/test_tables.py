"""Ratings, people records and word counts against SQL and worked examples."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from quarry.operators import ratings as RT
from quarry.plans import people, prose, ratings
from tests.support import assert_same

RATING_JOBS = ["ratings_clean", "user_rating_stats", "item_rating_stats", "rating_matrix_shape",
               "rating_distribution", "activity_quantiles", "most_rated_items", "item_mean_histogram", "item_ranking_page"]
PEOPLE_JOBS = ["people_csv_teen_names", "people_named_fields", "people_json_to_parquet",
               "people_age_next_year", "people_over_21", "people_age_counts"]


@pytest.mark.parametrize("name", RATING_JOBS)
def test_rating_jobs_match_sql(spark, odd, name):
    assert_same(getattr(ratings, name)(spark, odd), getattr(ratings, name.upper() + "_SQL"), odd)


@pytest.mark.parametrize("name", ["active_ratings", "user_activity_histogram", "top_percentile_ratings",
                                  "rating_block", "centered_ratings"])
def test_active_rating_jobs_match_sql(spark, name):
    from tests.conftest import data_dir

    sf = data_dir("sf0.1")
    assert_same(getattr(ratings, name)(spark, sf), getattr(ratings, name.upper() + "_SQL"), sf)


@pytest.mark.parametrize("name", PEOPLE_JOBS)
def test_people_jobs_match_sql(spark, odd, name):
    assert_same(getattr(people, name)(spark, odd), getattr(people, name.upper() + "_SQL"), odd)


def test_word_count_matches_sql(spark, odd):
    assert_same(prose.word_count_to_store(spark, odd), prose.WORD_COUNT_TO_STORE_SQL, odd)


def test_word_count_example(spark):
    counts = prose.word_counts(spark.createDataFrame([Row(line="to be  To be.")]))
    assert sorted((r.word, r.n) for r in counts.collect()) == [("", 1), ("To", 1), ("be", 1), ("be.", 1), ("to", 1)]


def test_interpolated_quantile_example(spark):
    df = spark.createDataFrame([Row(n=i) for i in range(1, 11)])
    q = RT.interpolated_quantiles(df, "n", [0.99]).collect()[0]
    assert q.value == pytest.approx(9.91)


def test_latest_valid_rating_wins(spark):
    import datetime as dt

    t = dt.datetime(2026, 3, 1)
    later = t + dt.timedelta(days=1)
    raw = spark.createDataFrame([
        Row(user_id=1, item_id=1, rating=3.0, rated_at=t),
        Row(user_id=1, item_id=1, rating=9.0, rated_at=later),   # invalid, never wins
        Row(user_id=1, item_id=2, rating=2.0, rated_at=t),
        Row(user_id=1, item_id=2, rating=4.0, rated_at=t),       # same time: higher wins
        Row(user_id=1, item_id=3, rating=None, rated_at=t),
    ], "user_id long, item_id long, rating double, rated_at timestamp")
    got = {(r.item_id): r.rating for r in RT.clean_ratings(raw).collect()}
    assert got == {1: 3.0, 2: 4.0}


def test_json_people_rules(spark):
    # Made-up payloads for the test, including malformed ones.
    docs = ['{"name":"Ann","age":30}', '{"name":"Bo","age":"31"}', '{"name":"Cy"}',
            '{"name":"Di","age":40', '[1,2]', '{"name":"Ed","age":22,"x":1}']
    df = spark.createDataFrame([Row(record_id=i, payload=d) for i, d in enumerate(docs)])
    good, bad = people.parse_json_people(df)
    assert {r.record_id: (r.name, r.age) for r in good.collect()} == {
        0: ("Ann", 30), 1: ("Bo", None), 2: ("Cy", None), 5: ("Ed", 22)}
    assert sorted(r.record_id for r in bad.collect()) == [3, 4]


def test_named_fields_keep_text(spark):
    df = spark.createDataFrame([Row(record_id=1, payload="Ann,  29 "), Row(record_id=2, payload="Bo"),
                                Row(record_id=3, payload=" Cy , unknown, x")])
    got = {r.record_id: (r.name, r.age) for r in people.named_fields(df, "name age").collect()}
    assert got == {1: ("Ann", "29"), 2: ("Bo", None), 3: (" Cy ", "unknown")}


def test_wide_and_long_ratings(spark):
    wide = spark.createDataFrame([Row(user_id=1, **{"10": 5.0, "11": None}), Row(user_id=2, **{"10": None, "11": 3.0})],
                                 "user_id long, `10` double, `11` double")
    long = RT.to_ratings(wide)
    assert sorted((r.user_id, r.item_id, r.rating) for r in long.collect()) == [(1, 10, 5.0), (2, 11, 3.0)]
    back = RT.block_wide(long.select("user_id", "item_id", "rating")).orderBy("user_id").collect()
    assert back[0]["10"] == 5.0 and back[0]["11"] is None and back[1]["11"] == 3.0


def test_mean_histogram_bins_are_exact(spark):
    means = {1: [3] * 7 + [4] * 3, 2: [3, 3, 4], 3: [5], 4: [3] * 101}  # 3.3, 3.33.., 5, 3
    df = spark.createDataFrame([(u, i, float(r)) for i, rs in means.items() for u, r in enumerate(rs)], "user_id long, item_id long, rating double")
    got = {(r.item_group, r.bin, r.bin_start): r["items"] for r in RT.item_mean_histogram(df).collect()}
    assert got == {("all", 33, 3.3): 2, ("all", 50, 5.0): 1, ("all", 30, 3.0): 1, ("over_100", 30, 3.0): 1}


def test_average_ranks_join_in_stretches(spark, monkeypatch):
    """Ties share the mean of their positions, however many stretches they fill."""
    from quarry.operators import ranking

    monkeypatch.setattr(ranking, "TIE_CHUNK", 2)
    df = spark.createDataFrame([(k, v) for k, v in enumerate([1, 5, 5, 5, 5, 5, 9])], "k int, v int")
    assert [r.rank for r in ranking.average_ranks(df, "v", key="k").orderBy("k").collect()] == [1, 4, 4, 4, 4, 4, 7]


def test_slices_of_rows(spark):
    from quarry.operators.ranking import slice_rows

    df = spark.range(50).repartition(7)
    got = lambda start, n: sorted((r.place, r.id) for r in slice_rows(df, ["id"], start, n).collect())
    assert got(25, 25) == [(k, k) for k in range(25, 50)] and got(0, 3) == [(0, 0), (1, 1), (2, 2)]
    assert got(48, 5) == [(48, 48), (49, 49)] and got(50, 5) == got(3, 0) == []
