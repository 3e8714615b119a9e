-- Rows and votes of the returns by the first fault that each row has.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY cntyvtd, statefp, countyfp, election_year, office,
                                              candidate, party, votes, reported_at) AS copy_no
    FROM election_returns
)
SELECT statefp, election_year,
       CASE WHEN copy_no > 1 THEN 'repeat'
            WHEN cntyvtd IS NULL OR cntyvtd = '' THEN 'no_vtd'
            WHEN votes IS NULL THEN 'no_votes'
            WHEN party NOT IN ('R', 'D', 'L', 'G', 'I', 'W') THEN 'bad_party'
            WHEN has_shape IS NULL THEN 'unknown_vtd'
            ELSE 'accepted' END AS status,
       count(*) AS n_rows, coalesce(sum(votes), 0)::BIGINT AS votes
FROM numbered
LEFT JOIN (SELECT DISTINCT statefp, cntyvtd, true AS has_shape FROM vtd_shapes)
    USING (statefp, cntyvtd)
GROUP BY ALL
