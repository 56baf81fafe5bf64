-- The exported records of the contacts that some request selects.
FROM ${export_rows} SEMI JOIN ${best_match} USING (archive_id, handle_id)
