-- The longest printable run of each rich-text blob.
SELECT * EXCLUDE (blob_kind) FROM ${blob_text_recovery} WHERE blob_kind = 'rich'
