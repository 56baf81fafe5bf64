-- Each edge of the undirected graph in both directions.
WITH pairs AS ${contact_graph}
SELECT owner_address AS address, contact_address AS neighbour FROM pairs
UNION
SELECT contact_address, owner_address FROM pairs
