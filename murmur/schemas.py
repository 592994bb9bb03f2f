"""Schemas of the records and tables the pipeline moves."""

from pyspark.sql import types as T

# What Spark's Kafka source yields for every record of a topic.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The producer's JSON object: two text fields, parsed leniently.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("channel", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)

HOUR_WINDOW = T.StructType(
    [
        T.StructField("start", T.TimestampType()),
        T.StructField("end", T.TimestampType()),
    ]
)

# The landed table: parsed message, its hour window and the typed partition keys.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("channel", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("window", HOUR_WINDOW),
        T.StructField("dt", T.DateType()),
        T.StructField("hr", T.IntegerType()),
    ]
)

# The landed table as written by the older layout, whose hour struct was the
# partition key and so reads back as text.
LEGACY_RAW_SCHEMA = T.StructType(
    [
        T.StructField("channel", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("window", T.StringType()),
    ]
)

PROCESSED_SCHEMA = T.StructType(
    LEGACY_RAW_SCHEMA.fields + [T.StructField("sentiment_score", T.FloatType())]
)

CHAT_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.StringType()),
        T.StructField("channel", T.StructType([T.StructField("name", T.StringType())])),
        T.StructField(
            "author",
            T.StructType(
                [
                    T.StructField("name", T.StringType()),
                    T.StructField("display_name", T.StringType()),
                ]
            ),
        ),
        T.StructField("content", T.StringType()),
        T.StructField("sent_at", T.TimestampType()),
    ]
)
