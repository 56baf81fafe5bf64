-- The text of each plain UTF-8 blob.
SELECT * EXCLUDE (blob_kind) FROM ${blob_text_recovery} WHERE blob_kind = 'utf8'
