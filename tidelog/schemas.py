"""Record shapes shared by all operators."""

from pyspark.sql import types as T

ITEM = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("price", T.DoubleType()),
])

ORDER = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("items", T.ArrayType(ITEM)),
    T.StructField("total_price", T.DoubleType()),
])
ORDER_FIELDS = [f.name for f in ORDER.fields]

USER = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("favorite_number", T.LongType()),
    T.StructField("favorite_color", T.StringType()),
])
USER_FIELDS = [f.name for f in USER.fields]

# The User reader schema as Avro field (name, type) pairs.
USER_AVRO_FIELDS = [("name", "string"), ("favorite_number", "long"), ("favorite_color", "string")]

HEADER = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
])

# The record shape of a topic reader (and of topic archives).
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("headers", T.ArrayType(HEADER)),
])
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]
RECORD_ID = ["topic", "partition", "offset"]

POSITIONS = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("next_offset", T.LongType()),
])
