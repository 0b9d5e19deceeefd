"""Schemas for the input tables and for the records parsed from feed lines."""

# A feed is a directory of raw lines. A delivery is a group of lines sent together, and a feeder
# is the producer that sent them.
FEED_SCHEMA = "line_id BIGINT, delivery INT, received_at TIMESTAMP_NTZ, feeder STRING, value STRING"

PEOPLE_SCHEMA = "name STRING, age INT"
STORED_WORDS_SCHEMA = "word STRING, count BIGINT"
TOPIC_MESSAGES_SCHEMA = "message_id BIGINT, shard INT, value STRING"
EVENTS_SCHEMA = "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING"
CUSTOMERS_SCHEMA = "c_custkey BIGINT, c_mktsegment STRING"
DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"

# The comma-separated fields of each record feed's lines, in order.
RECORD_SCHEMAS = {
    "person_lines": "name STRING, sex STRING",
    "timed_lines": "timestamp TIMESTAMP_LTZ, name STRING, sex STRING",
    "left_lines": "name STRING, sex STRING, timestamp1 TIMESTAMP_LTZ",
    "right_lines": "name STRING, age INT, timestamp2 TIMESTAMP_LTZ",
}

# The tables in a recorded dataset, each stored as <name>.parquet.
TABLE_SCHEMAS = {
    **dict.fromkeys([*RECORD_SCHEMAS, "text_lines"], FEED_SCHEMA),
    "people": PEOPLE_SCHEMA,
    "stored_words": STORED_WORDS_SCHEMA,
    "topic_messages": TOPIC_MESSAGES_SCHEMA,
    "events": EVENTS_SCHEMA,
    "customer": CUSTOMERS_SCHEMA,
    "documents": DOCUMENTS_SCHEMA,
}
