-- The House votes and voting districts that can and cannot be drawn.
WITH drawable AS (
    SELECT DISTINCT statefp, cntyvtd, cntyvtd AS drawn
    FROM vtd_shapes
    WHERE cntyvtd <> '' AND geom IS NOT NULL
)
SELECT r.statefp, election_year, count(DISTINCT drawn) AS n_matched,
       count(DISTINCT r.cntyvtd) FILTER (drawn IS NULL AND r.cntyvtd <> '') AS n_without_shape,
       (SELECT count(*) FROM drawable d WHERE d.statefp = r.statefp) - count(DISTINCT drawn)
           AS n_without_returns,
       coalesce(sum(votes) FILTER (drawn IS NOT NULL), 0)::BIGINT AS mapped_votes,
       coalesce(sum(votes) FILTER (drawn IS NULL), 0)::BIGINT AS lost_votes
FROM election_returns r LEFT JOIN drawable USING (statefp, cntyvtd)
WHERE regexp_full_match(office, 'U\.S\. Rep [0-9]+')
GROUP BY r.statefp, election_year
