"""Readers for the batch tables and the ad-click stream."""

from clickscope.sources.tables import (
    SchemaMismatchError,
    read_actions,
    read_ad_blacklist,
    read_ad_log,
    read_cities,
    read_click_store,
    read_products,
    read_table,
    read_tasks,
    read_users,
    table_path,
)

__all__ = [
    "SchemaMismatchError", "read_actions", "read_ad_blacklist", "read_ad_log", "read_cities",
    "read_click_store", "read_products", "read_table", "read_tasks", "read_users", "table_path",
]
