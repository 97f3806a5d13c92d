"""Audience reports on a few hand-made rows with hand-worked results. All rows are made up for this test."""

import datetime as dt

import pytest

from clickscope.operators import ads, audience
from clickscope.schemas import ACTIONS, USERS

COLUMNS = ["date", "user_id", "session_id", "page_id", "action_time", "search_keyword", "click_category_id",
           "click_product_id", "order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids"]


def action(user, session, time, **values):
    """One log row; ``time`` is ``day hour:minute`` in January 2024."""
    at = time and dt.datetime.strptime(f"2024-01-{time}", "%Y-%m-%d %H:%M")
    row = dict(date=dt.date(2024, 1, 1), user_id=user, session_id=session, page_id=1, action_time=at) | values
    return tuple(row.get(c) for c in COLUMNS)


@pytest.fixture(scope="module")
def log(spark):
    def make(*rows):
        return spark.createDataFrame(list(rows), ACTIONS)
    return make


def test_users_count_once_in_each_period_and_days_without_rows_are_listed(log):
    rows = [action(1, "a", "01 23:59"), action(1, "a", "02 00:01", pay_product_ids=""), action(2, "b", "02 10:00"),
            action(1, "c", "10 08:00", search_keyword="x"), action(None, "d", "11 08:00"), action(3, "e", None)]
    found = {r.date.day: tuple(r)[1:] for r in audience.daily_report(log(*rows, *rows)).collect()}
    assert found[1] == (1, 1, 1, 1, 0, 0, 0)
    assert found[2] == (2, 2, 2, 2, 0, 0, 1)
    assert found[8] == (0, 2, 2, 0, 0, 0, 0)
    assert found[9] == (0, 0, 2, 0, 0, 0, 0)
    assert found[10] == (1, 1, 2, 1, 1, 0, 0)
    assert sorted(found) == list(range(1, 11))


def test_clicks_belong_to_the_latest_search_even_hours_before(log):
    rows = [action(1, "a", "01 10:00", click_product_id=5),  # before any search
            action(1, "a", "01 10:05", search_keyword=" Red　 ＳＨＯＥ "), action(1, "a", "01 10:10", search_keyword="hat"),
            action(1, "a", "01 10:10", search_keyword="cap"), action(1, "a", "01 14:00", click_category_id=7),
            action(2, "b", "01 10:00", search_keyword="red shoe", pay_category_ids=""),
            action(2, "b", "01 11:00", search_keyword=" 　"), action(None, None, "01 11:00", search_keyword="lost")]
    found = {tuple(r) for r in audience.search_keywords(log(*rows, *rows)).collect()}
    assert found == {("red shoe", 2, 0, 1), ("hat", 1, 1, 0), ("cap", 1, 1, 0)}


def test_profiles_cover_users_without_any_row(spark, log):
    users = spark.createDataFrame([(1, "u", "n", 30, "t", "c", "f"), (2, "v", None, None, None, None, None)], USERS)
    rows = [action(1, "a", "01 10:00", click_category_id=9), action(1, "a", "02 10:00", click_category_id=4),
            action(1, "b", None, pay_category_ids="1"), action(1, None, "02 11:00", pay_category_ids="1")]
    clicks = spark.createDataFrame([(1,), (1,), (8,)], "user_id long")
    found = {r.user_id: tuple(r)[5:] for r in audience.user_profiles(users, log(*rows), clicks).collect()}
    first, last, *counts = found[1]
    assert (first.day, last.day, last.hour, counts) == (1, 2, 11, [2, 2, 1, 4, 2])
    assert found[2] == (None, None, 0, 0, 0, None, 0)


def test_affinity_compares_a_category_with_the_whole_shop(spark, log):
    users = spark.createDataFrame([(i, "u", "n", age, None, "c", sex) for i, age, sex in
                                   [(1, 39, "f"), (2, 30, "m"), (3, None, "m"), (4, 50, "f")]], USERS)
    rows = [action(1, "a", "01 10:00", click_category_id=7)] * 5 + [
        action(2, "b", "01 10:00", click_category_id=8), action(3, "c", "01 10:00", click_category_id=8),
        action(1, "a", "01 10:00", click_category_id=8), action(99, "d", "01 10:00", click_category_id=8)]
    found = {tuple(r)[:4]: (r.share, r.affinity) for r in audience.category_audience(log(*rows), users).collect()}
    assert found[7, "sex", "f", 1] == (1.0, pytest.approx(3.0))
    assert found[8, "sex", "m", 2] == (pytest.approx(2 / 3), pytest.approx(1.0))
    assert found[8, "age", "30", 2] == (1.0, 1.0)
    assert not any(attribute == "professional" for _, attribute, _, _ in found)


def test_reach_counts_a_user_once_in_every_total(spark):
    day = dt.date(2024, 1, 1)
    clicks = spark.createDataFrame([(day, "P", 1, 5), (day, "Q", 1, 5), (day, "P", 2, 6)],
                                   "date date, province string, ad_id int, user_id long")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in ads.reach(clicks).collect()}
    assert found[None, None, None] == (2, 1, 3)
    assert found[None, None, 1] == (1, 1, 2)
    assert found[day, "P", None] == (2, 0, 2)
    assert found[day, "P", 1] == (1, 0, 1)
    assert ads.reach(clicks.limit(0)).count() == 0
