-- Path totals of the handles that have a path.
SELECT * EXCLUDE (active) FROM ${contact_stats} WHERE active
