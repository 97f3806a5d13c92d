"""Erasing users from small made-up tables: what goes, what stays, and that a second run finds nothing."""

import datetime as dt

from clickscope.plans.erasure import erase_users
from clickscope.schemas import TABLES
from clickscope.sources import read_table, table_path


def test_all_traces_of_a_user_go_and_the_rest_stays(spark, tmp_path):
    day, now = dt.date(2024, 1, 1), dt.datetime(2024, 1, 1)

    def action(user, session):
        return (day, user, session, 1, now) + (None,) * 7

    kept_actions = [action(4, "shared"), action(4, "shared"), action(None, "other"), action(None, None)]
    messages = ["1 P C 3 9", " 1\tP  C 3", "x y z +3 w", "1 P C 33 9", "3 3 3 4 3", "", None, "heartbeat"]
    rows = {
        "user_info": [(i, "u", None, None, None, None, None) for i in (3, 4, None)],
        "user_visit_action": [action(3, "shared"), action(3, None), action(None, "shared"), *kept_actions],
        "ad_log": [(i, now, value) for i, value in enumerate(messages)],
        "ad_blacklist": [(3, now), (3, now), (5, now)],
        "ad_user_click_store": [(day, 4, 1, 2)],
    }
    source, once, twice = (str(tmp_path / name) for name in ("source", "once", "twice"))
    for name, values in rows.items():
        spark.createDataFrame(values, TABLES[name]).write.parquet(table_path(source, name))

    found = {r.table_name: (r.removed_rows, r.kept_rows) for r in erase_users(spark, source, once, [3]).collect()}
    assert found == {"user_info": (1, 2), "user_visit_action": (3, 4), "ad_log": (3, 5), "ad_blacklist": (2, 1),
                     "ad_user_click_store": (0, 1)}
    stored = [tuple(r) for r in read_table(spark, once, "user_visit_action").collect()]
    assert sorted(stored, key=str) == sorted(kept_actions, key=str)
    assert {r.value for r in read_table(spark, once, "ad_log").collect()} == set(messages[3:])
    assert all(r.removed_rows == 0 for r in erase_users(spark, once, twice, [3]).collect())
