"""Explicit schemas for the raw inputs. Schema inference is never used."""

CHAT_LINES_SCHEMA = (
    "line_id bigint, feed string, ts timestamp, landed_at timestamp, line string"
)

CHAT_RECORDS_SCHEMA = (
    "record_offset bigint, topic string, partition_no int, ts timestamp, "
    "record_key binary, record_value binary"
)

STREAM_PAGES_SCHEMA = (
    "page_id bigint, collector_id bigint, snapshot_ts timestamp, page_no int, "
    "http_status int, payload string"
)

FEED_STATUS_SCHEMA = (
    "seq bigint, collector_id bigint, ts timestamp, feed string, is_done boolean"
)

EMOTE_SET_RESPONSES_SCHEMA = (
    "response_id bigint, fetched_at timestamp, requested_sets array<string>, "
    "http_status int, payload string"
)

CATALOG_RESPONSES_SCHEMA = (
    "response_id bigint, fetched_at timestamp, http_status int, payload string"
)

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

TABLE_SCHEMAS = {
    "chat_lines": CHAT_LINES_SCHEMA,
    "chat_records": CHAT_RECORDS_SCHEMA,
    "stream_pages": STREAM_PAGES_SCHEMA,
    "feed_status": FEED_STATUS_SCHEMA,
    "emote_set_responses": EMOTE_SET_RESPONSES_SCHEMA,
    "catalog_responses": CATALOG_RESPONSES_SCHEMA,
    "documents": DOCUMENTS_SCHEMA,
}
