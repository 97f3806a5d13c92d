"""Joins of facts to dimensions and to small selections of keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def micros_literal(instant: dt.datetime):
    """A timestamp literal from an aware datetime, folded into a scan filter."""
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    us = (instant - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(us))


def with_users(actions: DataFrame, users: DataFrame,
               user_columns=("age", "professional", "city", "sex")) -> DataFrame:
    """Inner equi-join of actions to users on ``user_id``; unknown and null ids drop out."""
    return actions.join(users.select("user_id", *user_columns), "user_id", "inner")


def join_actions_users(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Actions with their user's attributes."""
    return (with_users(actions.select("user_id", "session_id", "page_id", "action_time"), users)
            .select("user_id", "session_id", "page_id", "action_time", "age", "professional",
                    "city", "sex"))


def enrich_clicks(clicks: DataFrame, users: DataFrame, cities: DataFrame,
                  products: DataFrame) -> DataFrame:
    """Product clicks joined to the user's city, every area of that exact city name, and the product.

    A city name listed under two areas yields one row per area; anything
    unmatched drops out. Spark broadcasts the small dimensions by their measured size.
    """
    with_city = clicks.join(users.select("user_id", "city"), "user_id")
    return (with_city
            .join(cities.select("city_name", "area"),
                  with_city["city"] == F.col("city_name"))
            .join(products.select("product_id", "product_name", "extend_info"),
                  F.col("click_product_id") == F.col("product_id"))
            .select("user_id", "session_id", "action_time", "product_id", "city_name", "area",
                    "product_name", "extend_info"))


def session_details(cohort: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every cohort row of the given sessions, once per stored occurrence.

    ``sessions`` is a small selection (sampled or top sessions); its distinct
    ids are semi-joined.
    """
    ids = sessions.select("session_id").where(F.col("session_id").isNotNull()).distinct()
    return cohort.join(ids, "session_id", "left_semi")
