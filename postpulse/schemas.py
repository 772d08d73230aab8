"""Fixed record schemas; no source is read with schema inference."""

from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

HASHTAG = StructType([StructField("text", StringType())])
HASHTAGS = ArrayType(HASHTAG)

GEO = StructType([
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
])

RAW_USER = StructType([
    StructField("id", LongType()),
    StructField("screen_name", StringType()),
    StructField("profile_image_https", StringType()),
    StructField("followers_count", IntegerType()),
])

# A raw post as the collector lands it.
RAW_POST = StructType([
    StructField("id", LongType()),
    StructField("text", StringType()),
    StructField("lang", StringType()),
    StructField("is_retweet", BooleanType()),
    StructField("created_at", TimestampType()),
    StructField("geo", GEO),
    StructField("hashtags", HASHTAGS),
    StructField("user", RAW_USER),
    StructField("received_at", TimestampType()),
])

WIRE_USER = StructType([
    StructField("id", LongType()),
    StructField("screen_name", StringType()),
    StructField("profile_image_https", StringType()),
])

# The compact transport record sent between the producer and the consumer.
WIRE_RECORD = StructType([
    StructField("id", LongType()),
    StructField("full_text", StringType()),
    StructField("location", StringType()),
    StructField("created_at", StringType()),
    StructField("hashtags", HASHTAGS),
    StructField("user", WIRE_USER),
])

# The same record as a topic's Avro messages hold it: only the location may be missing.
WIRE_MESSAGE = StructType([
    StructField("id", LongType(), False),
    StructField("full_text", StringType(), False),
    StructField("location", StringType()),
    StructField("created_at", StringType(), False),
    StructField("hashtags", ArrayType(StructType([StructField("text", StringType(), False)]), False), False),
    StructField("user", StructType([
        StructField("id", LongType(), False),
        StructField("screen_name", StringType(), False),
        StructField("profile_image_https", StringType(), False),
    ]), False),
])

# A message with its position in the topic.
TOPIC_MESSAGE = StructType([
    StructField("wire_partition", IntegerType()),
    StructField("wire_offset", LongType()),
    StructField("wire_timestamp", TimestampType()),
    StructField("value", BinaryType()),
])

# A transport record together with its position in the transport log.
WIRE_ENVELOPE = StructType(WIRE_RECORD.fields + [
    StructField("wire_partition", IntegerType()),
    StructField("wire_offset", LongType()),
    StructField("wire_timestamp", TimestampType()),
])

# The labeled corpus: six columns, as a headerless CSV file gives them.
TRAINING_ROW = StructType([
    StructField("polarity", IntegerType()),
    StructField("id", LongType()),
    StructField("date", StringType()),
    StructField("query", StringType()),
    StructField("user", StringType()),
    StructField("tweet", StringType()),
])

# Labeled posts for measuring accuracy.
HELDOUT_ROW = StructType([
    StructField("id", LongType()),
    StructField("polarity", IntegerType()),
    StructField("tweet", StringType()),
])

TERM = StructType([
    StructField("id", IntegerType()),
    StructField("name", StringType()),
    StructField("keywords", StringType()),
])

ENRICHED_USER = StructType([
    StructField("id", LongType()),
    StructField("screen_name", StringType()),
    StructField("profile_image_url_https", StringType()),
])

CATEGORY = StructType([
    StructField("id", IntegerType()),
    StructField("text", StringType()),
])

USERS_TABLE = StructType([
    StructField("user_id", LongType()),
    StructField("screen_name", StringType()),
    StructField("profile_image_url_https", StringType()),
    StructField("last_created_at", TimestampType()),
    StructField("last_post_id", LongType()),
])

POSTS_TABLE = StructType([
    StructField("id", LongType()),
    StructField("full_text", StringType()),
    StructField("location", StringType()),
    StructField("sentiment", StringType()),
    StructField("sentiment_ml", StringType()),
    StructField("created_at", TimestampType()),
    StructField("user_id", LongType()),
])

HASHTAGS_TABLE = StructType([
    StructField("hashtag_id", LongType()),
    StructField("text", StringType()),
])
