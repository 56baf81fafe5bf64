"""Message content classification and display values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatstrata.functions.basics import (
    ColumnOrName,
    as_column,
    is_non_empty,
    is_flag_set,
    default_if_empty,
)
from chatstrata.functions.text import recover_text

# Placeholders for messages without text, keyed by content kind. "%s" is the originating app's bundle ID.
PLACEHOLDERS = {
    "attachment": "[Attachment]",
    "app": "[App Message: %s]",
    "reaction": "[Reaction/Effect]",
    "none": "[No text content]",
}

# Display labels for the archive owner, a missing address, a missing service and a non-app message.
OWNER_NAME = "Me"
MISSING_NAME = "None"
UNKNOWN_SERVICE = "Unknown"
PLAIN_MESSAGE_TYPE = "Text"


def is_outgoing() -> Column:
    """Check whether the archive owner sent the message."""
    return is_flag_set("is_from_me")


def has_attachments() -> Column:
    """Check whether the message has attachments."""
    return is_flag_set("cache_has_attachments")


def has_stored_text() -> Column:
    """Check whether the ``text`` column is non-empty. Whitespace counts as text; blob contents do not."""
    return is_non_empty("text")


def _switch_on_textless_kind(
    attachment: str, app: str | Column, reaction: str, none: str
) -> Column:
    return (
        F.when(has_attachments(), attachment)
        .when(is_non_empty("balloon_bundle_id"), app)
        .when(is_flag_set("associated_message_type"), reaction)
        .otherwise(none)
    )


def textless_kind() -> Column:
    """Classify a message without text as ``attachment``, ``app``, ``reaction`` or ``none``."""
    return _switch_on_textless_kind(*PLACEHOLDERS)


def placeholder() -> Column:
    """Return the placeholder to display for a message without text."""
    app_placeholder = F.format_string(PLACEHOLDERS["app"], "balloon_bundle_id")
    return _switch_on_textless_kind(**{**PLACEHOLDERS, "app": app_placeholder})


def content_kind(extracted_text: ColumnOrName | None = None) -> Column:
    """Return ``text`` for a readable message, otherwise its ``textless_kind``. Recovers the text if not provided."""
    text = recover_text() if extracted_text is None else as_column(extracted_text)
    return F.when(text.isNotNull(), "text").otherwise(textless_kind())


def display_text(extracted_text: ColumnOrName | None = None) -> Column:
    """Return the message text or its placeholder, never null. Recovers the text if not provided."""
    return F.coalesce(
        recover_text() if extracted_text is None else extracted_text, placeholder()
    )


def sender(contact: ColumnOrName = "contact_identifier") -> Column:
    """Return ``Me`` for outgoing messages, otherwise the contact, who may not be the author in a group chat."""
    return F.when(is_outgoing(), OWNER_NAME).otherwise(as_column(contact))


def service_name() -> Column:
    """Return the messaging service, or ``Unknown`` if it is missing."""
    return default_if_empty("service", UNKNOWN_SERVICE)


def message_type() -> Column:
    """Return the originating app's bundle ID, defaulting to ``Text`` even for attachments and reactions."""
    return default_if_empty("balloon_bundle_id", PLAIN_MESSAGE_TYPE)
