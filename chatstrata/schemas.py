"""Keys and declared schemas of the input tables.

Message, handle and chat ids are unique only within an archive, so every key starts with ``archive_id``.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ARCHIVE_KEY = ["archive_id"]
MESSAGE_KEY = ["archive_id", "message_id"]
CONTACT_KEY = ["archive_id", "handle_id"]
CHAT_KEY = ["archive_id", "chat_id"]

# Ascending by date, nulls first. The id breaks ties, giving a total order within an archive.
MESSAGE_ORDER = ["date", "message_id"]

INTEGER = LongType()
TEXT = StringType()
BLOB = BinaryType()
TIMESTAMP = TimestampNTZType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


MESSAGE_CONTENT_FIELDS = {
    "guid": TEXT,
    "text": TEXT,
    "attributedbody": BLOB,
    "payload_data": BLOB,
    "date": INTEGER,
    "date_read": INTEGER,
    "date_delivered": INTEGER,
    "is_from_me": INTEGER,
    "service": TEXT,
    "account": TEXT,
    "subject": TEXT,
    "cache_has_attachments": INTEGER,
    "balloon_bundle_id": TEXT,
    "associated_message_type": INTEGER,
    "message_summary_info": BLOB,
    "associated_message_guid": TEXT,
    "reply_to_guid": TEXT,
    "handle_id": INTEGER,
}

# The five tables that make up an archive.
ARCHIVE_TABLES = {
    "messages": schema_of(
        archive_id=TEXT, message_id=INTEGER, **MESSAGE_CONTENT_FIELDS
    ),
    "handles": schema_of(
        archive_id=TEXT,
        handle_id=INTEGER,
        id=TEXT,
        uncanonicalized_id=TEXT,
        service=TEXT,
        person_centric_id=TEXT,
    ),
    "chats": schema_of(archive_id=TEXT, chat_id=INTEGER, display_name=TEXT),
    "chat_handle_join": schema_of(archive_id=TEXT, chat_id=INTEGER, handle_id=INTEGER),
    "chat_message_join": schema_of(
        archive_id=TEXT, chat_id=INTEGER, message_id=INTEGER
    ),
}

TABLES = {
    **ARCHIVE_TABLES,
    "archive_list": schema_of(
        archive_id=TEXT,
        owner_id=INTEGER,
        owner_address=TEXT,
        copied_at=TIMESTAMP,
        time_zone=TEXT,
    ),
    "archive_files": schema_of(
        archive_id=TEXT, source_path=TEXT, copied_at=TIMESTAMP, content=BLOB
    ),
    "live_archives": schema_of(
        archive_id=TEXT,
        source_path=TEXT,
        copied_at=TIMESTAMP,
        content=BLOB,
        wal_content=BLOB,
    ),
    "rich_messages": schema_of(
        archive_id=TEXT,
        message_id=INTEGER,
        attributedbody=BLOB,
        payload_data=BLOB,
        balloon_bundle_id=TEXT,
    ),
    "message_updates": schema_of(
        update_id=INTEGER,
        archive_id=TEXT,
        message_id=INTEGER,
        captured_at=TIMESTAMP,
        change_kind=TEXT,
        chat_id=INTEGER,
        **MESSAGE_CONTENT_FIELDS,
    ),
    "message_labels": schema_of(
        archive_id=TEXT, message_id=INTEGER, is_junk=BooleanType()
    ),
    "search_requests": schema_of(
        request_id=INTEGER,
        archive_id=TEXT,
        term=TEXT,
        selection=INTEGER,
        message_limit=INTEGER,
    ),
    "watch_terms": schema_of(term_id=INTEGER, term_kind=TEXT, term=TEXT),
}
