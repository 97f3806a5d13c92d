"""Declared schemas of the input tables and the result tables."""

from pyspark.sql import types as T

ACTIONS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("action_time", T.TimestampType()),
    T.StructField("search_keyword", T.StringType()),
    T.StructField("click_category_id", T.LongType()),
    T.StructField("click_product_id", T.LongType()),
    T.StructField("order_category_ids", T.StringType()),
    T.StructField("order_product_ids", T.StringType()),
    T.StructField("pay_category_ids", T.StringType()),
    T.StructField("pay_product_ids", T.StringType()),
])

ACTION_COLUMNS = [f.name for f in ACTIONS.fields]

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("professional", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("sex", T.StringType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("extend_info", T.StringType()),
])

CITIES = T.StructType([
    T.StructField("city_id", T.IntegerType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("area", T.StringType()),
])

TASKS = T.StructType([
    T.StructField("task_id", T.IntegerType()),
    T.StructField("task_name", T.StringType()),
    T.StructField("create_time", T.StringType()),
    T.StructField("start_time", T.StringType()),
    T.StructField("finish_time", T.StringType()),
    T.StructField("task_type", T.StringType()),
    T.StructField("task_status", T.StringType()),
    T.StructField("task_param", T.StringType()),
])

AD_LOG = T.StructType([
    T.StructField("log_offset", T.LongType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

AD_BLACKLIST = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("listed_at", T.TimestampType()),
])

AD_USER_CLICK_STORE = T.StructType([
    T.StructField("click_date", T.DateType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("ad_id", T.IntegerType()),
    T.StructField("click_count", T.LongType()),
])

TABLES = {
    "user_visit_action": ACTIONS,
    "user_info": USERS,
    "product_info": PRODUCTS,
    "city_info": CITIES,
    "task": TASKS,
    "ad_log": AD_LOG,
    "ad_blacklist": AD_BLACKLIST,
    "ad_user_click_store": AD_USER_CLICK_STORE,
}
