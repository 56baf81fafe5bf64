-- The handles that match each watched contact term.
SELECT term_id, archive_id, handle_id, id AS contact_identifier, uncanonicalized_id, service
FROM ${folded_terms}
JOIN ${folded_handles}
  ON coalesce(term, '') = '' OR folded_id LIKE '%' || folded || '%' OR folded_typed_id LIKE '%' || folded || '%'
WHERE term_kind = 'contact'
