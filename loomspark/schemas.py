"""Record shapes used throughout the library.

Every record is a flat struct.  Column order matters: it is the order of the
JSON fields the application writes and of the columns its jobs return.
"""

from __future__ import annotations

from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

# Shape of a keyed topic as read from a message log (or its file landing).
TOPIC_DDL = "key string, value string, partition_id int, log_offset bigint, log_time timestamp"
TOPIC_SCHEMA = StructType([
    StructField("key", StringType()), StructField("value", StringType()),
    StructField("partition_id", IntegerType()), StructField("log_offset", LongType()),
    StructField("log_time", TimestampType())])

# Shape of the CSV backfill table: one row per line of a headerless file.
CSV_LINES_DDL = "feed string, file_name string, line_no bigint, line string"

# Lookup-service request log.
LOOKUP_REQUESTS_DDL = (
    "request_id bigint, received_at timestamp, method string, path string, client_addr string"
)

ACCOUNT_COLUMNS = ["id", "channel", "dateOfBirth", "country"]
SUBSCRIPTION_COLUMNS = [
    "id", "accountID", "product", "startDate", "endDate",
    "mrr", "quantity", "units", "billPeriodMonths",
]
EVENT_TYPE_COLUMNS = ["eventTypeID", "eventTypeName"]
EVENT_COLUMNS = ["accountID", "eventTime", "eventTypeID"]
ENRICHED_COLUMNS = [
    "channel", "dateOfBirth", "country", "eventTime", "eventTypeName",
    "subscriptionID", "accountID", "product", "subscriptionStartDate",
    "subscriptionEndDate", "mrr", "quantity", "units", "billPeriodMonths",
]

# Log position columns carried by every decoded topic record.
POSITION_COLUMNS = ["partition_id", "log_offset", "log_time"]
