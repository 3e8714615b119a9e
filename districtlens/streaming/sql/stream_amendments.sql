-- The recount decision in force for each count.
SELECT statefp, election_year, cntyvtd, office, candidate, amendment_id, kind,
       if(kind = 'void', NULL, votes) AS votes, issued_at,
       count(DISTINCT amendment_id) OVER same_count AS n_decisions
FROM return_amendments
WHERE NOT (kind = 'set' AND votes IS NULL)
WINDOW same_count AS (PARTITION BY statefp, election_year, cntyvtd, office, candidate)
QUALIFY row_number() OVER (same_count ORDER BY issued_at DESC, amendment_id DESC) = 1
