"""Declared schemas of every table the engine reads or writes."""

from pyspark.sql import types as T

# The twelve string fields of one asset element of a snapshot document, in wire order.
ASSET_FIELDS = [
    "id", "rank", "symbol", "name", "supply", "maxSupply", "marketCapUsd",
    "volumeUsd24Hr", "priceUsd", "changePercent24Hr", "vwap24Hr", "explorer",
]

# The seven numeric measures; refined to decimal(38,5), with a missing value stored as 0.
MEASURES = [
    "supply", "maxSupply", "marketCapUsd", "volumeUsd24Hr", "priceUsd",
    "changePercent24Hr", "vwap24Hr",
]

MEASURE_TYPE = T.DecimalType(38, 5)

# Value stored for a missing explorer URL.
MISSING_EXPLORER = "N/D"

ASSET_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in ASSET_FIELDS])

# A snapshot document: {"data": [asset, ...], "timestamp": <epoch ms>}.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("data", T.ArrayType(ASSET_SCHEMA, True), True),
    T.StructField("timestamp", T.LongType(), True),
])

# Rows as a topic source delivers them (the standard Kafka source layout).
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

# Lines of landed API response files.
RESPONSE_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_number", T.IntegerType(), True),
    T.StructField("value", T.StringType(), True),
])

# Raw rows after flattening: wire strings plus the envelope time and the ingest stamp.
RAW_ASSET_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType(), True) for f in ASSET_FIELDS]
    + [
        T.StructField("timestamp", T.LongType(), True),
        T.StructField("ingestBy", T.StringType(), True),
        T.StructField("ingestAt", T.TimestampType(), True),
    ]
)

# Refined snapshot rows, in stored column order.
REFINED_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType(), True),
        T.StructField("rank", T.IntegerType(), True),
        T.StructField("symbol", T.StringType(), True),
        T.StructField("name", T.StringType(), True),
    ]
    + [T.StructField(m, MEASURE_TYPE, True) for m in MEASURES]
    + [
        T.StructField("explorer", T.StringType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("ingestBy", T.StringType(), True),
        T.StructField("ingestAt", T.TimestampType(), True),
        T.StructField("refinedBy", T.StringType(), True),
        T.StructField("refinedAt", T.TimestampType(), True),
    ]
)
REFINED_COLUMNS = [f.name for f in REFINED_SCHEMA.fields]

# The stored history: refined rows plus the store's surrogate key `_id` (24-hex object id).
HISTORY_SCHEMA = T.StructType([T.StructField("_id", T.StringType(), True)] + REFINED_SCHEMA.fields)
HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]

HOLDINGS_SCHEMA = T.StructType([
    T.StructField("holding_id", T.LongType(), True),
    T.StructField("account_id", T.LongType(), True),
    T.StructField("symbol", T.StringType(), True),
    T.StructField("quantity", T.DoubleType(), True),
    T.StructField("updated_at", T.TimestampType(), True),
])

VENUE_QUOTE_SCHEMA = T.StructType([
    T.StructField("quote_id", T.LongType(), True),
    T.StructField("venue", T.StringType(), True),
    T.StructField("id", T.StringType(), True),
    T.StructField("priceUsd", MEASURE_TYPE, True),
    T.StructField("volumeUsd24Hr", MEASURE_TYPE, True),
    T.StructField("timestamp", T.TimestampType(), True),
])

SUMMARY_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("symbol", T.StringType(), True),
    T.StructField("start_date", T.DateType(), True),
    T.StructField("end_date", T.DateType(), True),
    T.StructField("quantity", T.DoubleType(), True),
    T.StructField("requested_at", T.TimestampType(), True),
])
