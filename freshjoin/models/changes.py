"""Schemas and constants for the two kinds of change record.

A *write* is sent by an application and is either a full new row or a delete. Writes are applied in
`write_id` order, and rows with the same `write_id` are duplicate deliveries of one write.

An *event* only records that a row was inserted or updated. Events are held in the change queue in
`id` order and are *pending* until `processed_at` is set.
"""

from freshjoin.models.columns import (
    TIMESTAMP,
    LONG,
    TEXT,
    optional,
    required,
    make_schema,
)

INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"
UPSERTS = (INSERT, UPDATE)
OPERATIONS = (INSERT, UPDATE, DELETE)

ROW_KEY = ("source_table", "pk_id")
"""Key columns that identify the source row of a write or an event."""

WRITE_HEADER = (
    required("write_id", LONG),
    required("source_table", TEXT),
    required("op", TEXT),
    optional("pk_id", LONG),
)

BATCH_SIZE = 1_000
"""Default number of events that a consumer reads from the queue per batch."""

QUEUE_NAME = "change_queue"
QUEUE_SCHEMA = make_schema(
    required("id", LONG),
    required("source_table", TEXT),
    required("pk_id", LONG),
    required("op", TEXT),
    required("created_at", TIMESTAMP),
    optional("processed_at", TIMESTAMP),
    optional("error", TEXT),
)
