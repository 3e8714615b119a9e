-- The top race votes and leader of each drawable voting district feature.
WITH features AS (
    SELECT election_year, fid, coalesce(sum(votes), 0)::BIGINT AS all_votes,
           coalesce(sum(votes) FILTER (party = 'R'), 0)::BIGINT AS rep_votes,
           coalesce(sum(votes) FILTER (party = 'D'), 0)::BIGINT AS dem_votes
    FROM election_returns JOIN vtd_shapes USING (statefp, cntyvtd)
    WHERE office IN ('President', 'Governor') AND cntyvtd <> '' AND geom IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE WHEN rep_votes > dem_votes THEN 'R' WHEN dem_votes > rep_votes THEN 'D'
               WHEN dem_votes > 0 THEN 'tie' END AS leader
FROM features
