"""Fixed schemas of every table the jobs read. Nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql import types as T

LAKE_COLUMNS = [
    "pulled_date",
    "integration",
    "topic",
    "title",
    "description",
    "url",
    "published_at",
    "content_type",
]

# The content lake: six stored columns plus the two partition columns.
LAKE = T.StructType(
    [
        T.StructField("pulled_date", T.DateType()),
        T.StructField("integration", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("content_type", T.StringType()),
    ]
)

SUBSCRIBER = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("registered_at", T.TimestampType()),
        T.StructField("telegram_id", T.LongType()),
        T.StructField("telegram_chat_id", T.LongType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("publish_at", T.IntegerType()),
        T.StructField("settings_modified_at", T.TimestampType()),
    ]
)

FEED_INTEGRATION = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("subscriber", T.StringType()),
        T.StructField("integration", T.StringType()),
    ]
)

FEED_TOPIC = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("owner", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("lang", T.StringType()),
    ]
)

PULLER_STATE = T.StructType(
    [
        T.StructField("integration", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

LANDED_PAGE = T.StructType(
    [
        T.StructField("landing_id", T.LongType()),
        T.StructField("pull_id", T.LongType()),
        T.StructField("integration", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

PULL_REQUEST = T.StructType(
    [
        T.StructField("pull_id", T.LongType()),
        T.StructField("integration", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("from_at", T.TimestampType()),
        T.StructField("to_at", T.TimestampType()),
        T.StructField("pages", T.IntegerType()),
        T.StructField("error", T.StringType()),
    ]
)

CHAT_UPDATE = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("telegram_id", T.LongType()),
        T.StructField("chat_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("callback_data", T.StringType()),
    ]
)

SETUP_EVENT = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("subscriber", T.StringType()),
        T.StructField("attempt", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("kind", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("probe_error", T.StringType()),
    ]
)

AMOUNT = T.DecimalType(38, 18)

ORDER_EVENT = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("seq", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("seller", T.StringType()),
        T.StructField("amount", AMOUNT),
        T.StructField("currency", T.StringType()),
        T.StructField("buyer", T.StringType()),
        T.StructField("screenshot_url", T.StringType()),
    ]
)

PERSONAL_INFO = T.StructType(
    [
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("birth_date", T.DateType()),
        T.StructField("citizenship", T.StringType()),
    ]
)
TRAVEL_RECORD = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("from_date", T.DateType()),
        T.StructField("to_date", T.DateType()),
    ]
)
DOCUMENT = T.StructType(
    [
        T.StructField("document_type", T.StringType()),
        T.StructField("document_id", T.StringType()),
    ]
)
SUBMISSION = T.StructType(
    [
        T.StructField("delivery_address", T.StringType()),
        T.StructField("phone_number", T.StringType()),
        T.StructField(
            "biometrics",
            T.StructType(
                [
                    T.StructField("photo_id", T.StringType()),
                    T.StructField("fingerprints_id", T.StringType()),
                ]
            ),
        ),
    ]
)

APPLICATION_EVENT = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("application_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("seq", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("info", PERSONAL_INFO),
        T.StructField("record", TRAVEL_RECORD),
        T.StructField("documents", T.ArrayType(DOCUMENT)),
        T.StructField("submission", SUBMISSION),
        T.StructField("score", T.IntegerType()),
        T.StructField("approved", T.BooleanType()),
    ]
)

ASPECT = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("consumer_group", T.StringType()),
    ]
)

ROLLOUT_SERVICE = T.StructType(
    [
        T.StructField("rollout_id", T.LongType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("service_id", T.StringType()),
        T.StructField("deployed_at", T.TimestampType()),
        T.StructField("aspects", T.ArrayType(ASPECT)),
    ]
)

TRAFFIC_SAMPLE = T.StructType(
    [
        T.StructField("rollout_id", T.LongType()),
        T.StructField("service_id", T.StringType()),
        T.StructField("aspect_pos", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("total", T.IntegerType()),
        T.StructField("errors", T.IntegerType()),
        T.StructField("lag", T.IntegerType()),
    ]
)

TABLES = {
    "content_item": LAKE,
    "subscriber": SUBSCRIBER,
    "feed_integration": FEED_INTEGRATION,
    "feed_topic": FEED_TOPIC,
    "puller_state": PULLER_STATE,
    "landed_page": LANDED_PAGE,
    "pull_request": PULL_REQUEST,
    "chat_update": CHAT_UPDATE,
    "setup_event": SETUP_EVENT,
    "order_event": ORDER_EVENT,
    "application_event": APPLICATION_EVENT,
    "rollout_service": ROLLOUT_SERVICE,
    "traffic_sample": TRAFFIC_SAMPLE,
}

# Stored recommendations: one header per (owner, integration, date) and items
# tagged with the batch that stored them.
HEADER = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("owner", T.StringType()),
        T.StructField("integration", T.LongType()),
        T.StructField("for_date", T.DateType()),
    ]
)

ITEM = T.StructType(
    [
        T.StructField("recommendation", T.StringType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("topic", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("content_type", T.StringType()),
    ]
)

PROCESSING_RESULT = T.StructType(
    [
        T.StructField("integration", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("inserted", T.LongType()),
    ]
)

FEED_ITEM = T.StructType(
    [
        T.StructField("rank", T.IntegerType()),
        T.StructField("topic", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("content_type", T.StringType()),
    ]
)

FEED = T.StructType(
    [
        T.StructField("integration", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("items", T.ArrayType(FEED_ITEM)),
    ]
)
