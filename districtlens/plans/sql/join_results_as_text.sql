-- Every voting district feature in every election, with one race's votes as text.
WITH results AS (
    SELECT statefp, election_year, cntyvtd, coalesce(sum(votes), 0)::BIGINT AS total_votes,
           coalesce(sum(votes) FILTER (party = 'R'), 0)::BIGINT AS rep_votes,
           coalesce(sum(votes) FILTER (party = 'D'), 0)::BIGINT AS dem_votes
    FROM election_returns
    WHERE office = 'U.S. Rep 27' AND cntyvtd <> ''
    GROUP BY ALL
), features AS (
    SELECT fid, statefp, cntyvtd,
           unnest((SELECT list(DISTINCT election_year) FROM results)) AS election_year
    FROM vtd_shapes
)
SELECT fid, f.election_year, f.cntyvtd AS layer_cntyvtd, r.cntyvtd AS results_cntyvtd,
       total_votes::VARCHAR AS results_total_votes, rep_votes::VARCHAR AS results_rep_votes,
       dem_votes::VARCHAR AS results_dem_votes
FROM features f LEFT JOIN results r USING (statefp, election_year, cntyvtd)
