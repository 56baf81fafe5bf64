-- Watched terms with A-Z lowered.
SELECT *, translate(term, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded FROM watch_terms
