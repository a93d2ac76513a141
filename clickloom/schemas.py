"""Declared schemas of the commerce tables and the app-log records."""

from __future__ import annotations

from pyspark.sql import types as T

# One row per shop action: a search, click, order or payment.
ACTION_SCHEMA = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("action_time", T.StringType()),
        T.StructField("search_keyword", T.StringType()),
        T.StructField("click_category_id", T.LongType()),
        T.StructField("click_product_id", T.LongType()),
        T.StructField("order_category_ids", T.StringType()),
        T.StructField("order_product_ids", T.StringType()),
        T.StructField("pay_category_ids", T.StringType()),
        T.StructField("pay_product_ids", T.StringType()),
        T.StructField("city_id", T.LongType()),
    ]
)

USER_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("professional", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("sex", T.StringType()),
    ]
)

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("extend_info", T.StringType()),
    ]
)

# A raw log table: one landed line and its landing day.
RAW_LOG_SCHEMA = T.StructType(
    [T.StructField("line", T.StringType()), T.StructField("dt", T.StringType())]
)

# Records as the log collector delivers them.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_partition", T.IntegerType()),
        T.StructField("record_offset", T.LongType()),
        T.StructField("broker_time", T.TimestampNTZType()),
        T.StructField("value", T.StringType()),
    ]
)

# The 17 device and user fields every app log carries (the `cm` object of an
# event line, the top level of a start line), in their published order.
COMMON_FIELDS = [
    "mid", "uid", "vc", "vn", "l", "sr", "os", "ar", "md",
    "ba", "sv", "g", "hw", "t", "nw", "ln", "la",
]

# The seven launch fields a start log adds after the common ones.
START_ONLY_FIELDS = [
    "entry", "open_ad_type", "action", "loading_time", "detail", "extend1", "en",
]
START_FIELDS = COMMON_FIELDS + START_ONLY_FIELDS

# Payload (`kv`) fields of each event name, with their types. Names, order and
# types are the app's published event formats.
EVENT_PAYLOADS: dict[str, list[tuple[str, str]]] = {
    "display": [
        ("action", "string"), ("goodsid", "string"), ("place", "string"),
        ("extend1", "string"), ("category", "string"),
    ],
    "newsdetail": [
        ("entry", "string"), ("action", "string"), ("goodsid", "string"),
        ("showtype", "string"), ("news_staytime", "string"),
        ("loading_time", "string"), ("type1", "string"), ("category", "string"),
    ],
    "loading": [
        ("action", "string"), ("loading_time", "string"), ("loading_way", "string"),
        ("extend1", "string"), ("extend2", "string"), ("type", "string"),
        ("type1", "string"),
    ],
    "ad": [
        ("entry", "string"), ("action", "string"), ("content", "string"),
        ("detail", "string"), ("source", "string"), ("behavior", "string"),
        ("newstype", "string"), ("show_style", "string"),
    ],
    "notification": [
        ("action", "string"), ("type", "string"), ("ap_time", "string"),
        ("content", "string"),
    ],
    "active_foreground": [("push_id", "string"), ("access", "string")],
    "active_background": [("active_source", "string")],
    "error": [("errorBrief", "string"), ("errorDetail", "string")],
    "comment": [
        ("comment_id", "int"), ("userid", "int"), ("p_comment_id", "int"),
        ("content", "string"), ("addtime", "string"), ("other_id", "int"),
        ("praise_count", "int"), ("reply_count", "int"),
    ],
    "favorites": [
        ("id", "int"), ("course_id", "int"), ("userid", "int"), ("add_time", "string"),
    ],
    "praise": [
        ("id", "int"), ("userid", "int"), ("target_id", "int"), ("type", "int"),
        ("add_time", "string"),
    ],
}

EVENT_NAMES = list(EVENT_PAYLOADS)

START_TOPIC = "topic_start"
EVENT_TOPIC = "topic_event"
