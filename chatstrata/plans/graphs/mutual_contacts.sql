-- Common neighbours per edge.
WITH arcs AS ${contact_arcs},
     neighbours AS (SELECT address, list(neighbour) AS known FROM arcs GROUP BY address)
SELECT a.address AS address_a, b.address AS address_b, len(list_intersect(a.known, b.known)) AS mutual_count,
       len(a.known) AS contacts_a, len(b.known) AS contacts_b
FROM arcs
JOIN neighbours AS a ON a.address = arcs.address
JOIN neighbours AS b ON b.address = arcs.neighbour
WHERE a.address < b.address AND list_has_any(a.known, b.known)
