-- Handles with A-Z lowered in both identifiers, and the address of the first.
SELECT *,
       translate(id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded_id,
       translate(uncanonicalized_id, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded_typed_id,
       nullif(if(contains(folded_id, '@'), folded_id, regexp_replace(folded_id, '[^a-z0-9]', '', 'g')), '') AS address
FROM handles
