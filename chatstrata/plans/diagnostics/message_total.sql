-- Messages per archive.
SELECT archive_id, message_total FROM ${content_profile}
