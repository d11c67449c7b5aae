"""Record layouts used across the engine.

Payload fields are declared once, with the JSON kind each must have. Decoding
never infers a schema: a field takes its value only when the JSON type fits.
"""

from __future__ import annotations

from pyspark.sql import types as T

# JSON kinds a payload field may require: a 64-bit integer, any number, or a string.
INT = "int"
NUMBER = "number"
STRING = "string"

# Transaction payload published on the transaction topic.
TRANSACTION_FIELDS = (
    ("transaction_id", INT),
    ("user_id", INT),
    ("amount", NUMBER),
    ("timestamp", STRING),
    ("location", STRING),
)

# Amount alert payload published by the streaming detector.
AMOUNT_ALERT_FIELDS = (
    ("user_id", INT),
    ("transaction_id", INT),
    ("amount", NUMBER),
    ("location", STRING),
    ("timestamp", STRING),
    ("reason", STRING),
)

# Velocity alert payload published by the streaming detector.
VELOCITY_ALERT_FIELDS = (
    ("user_id", INT),
    ("txn_count", INT),
    ("timestamp", STRING),
    ("reason", STRING),
)

# A topic as stored: one row per message.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType(), False),
        T.StructField("offset", T.LongType(), False),
        T.StructField("broker_time", T.TimestampType(), False),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

# The keyed ledger and the stored transaction tables.
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.LongType(), False),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("amount", T.DecimalType(10, 2), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("location", T.StringType(), True),
    ]
)

LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]

# Decoded transaction fields, as carried on the wire.
WIRE_TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("transaction_id", T.LongType(), True),
        T.StructField("user_id", T.LongType(), True),
        T.StructField("amount", T.DoubleType(), True),
        T.StructField("timestamp", T.StringType(), True),
        T.StructField("location", T.StringType(), True),
    ]
)

SPARK_TYPE = {INT: "BIGINT", NUMBER: "DOUBLE", STRING: "STRING"}

# Storage limits of the stored tables: amount DECIMAL(10,2), location VARCHAR(10).
STORED_AMOUNT_TYPE = T.DecimalType(10, 2)
MAX_LOCATION_CHARS = 10
