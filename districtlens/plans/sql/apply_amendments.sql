-- Each candidate's count per voting district after the latest recount decision on it.
WITH counts AS (
    SELECT statefp, election_year, cntyvtd, office, candidate,
           coalesce(sum(votes), 0)::BIGINT AS reported
    FROM election_returns
    WHERE cntyvtd <> ''
    GROUP BY ALL
), decisions AS (
    SELECT * FROM return_amendments
    WHERE cntyvtd <> '' AND NOT (kind = 'set' AND votes IS NULL)
    QUALIFY row_number() OVER (PARTITION BY statefp, election_year, cntyvtd, office, candidate
                               ORDER BY issued_at DESC, amendment_id DESC) = 1
)
SELECT statefp, election_year, cntyvtd, office, candidate,
       coalesce(votes, reported) AS votes, amendment_id
FROM counts FULL JOIN decisions USING (statefp, election_year, cntyvtd, office, candidate)
WHERE kind IS DISTINCT FROM 'void'
