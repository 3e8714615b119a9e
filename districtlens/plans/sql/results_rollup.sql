-- The top race by county, by state and overall.
WITH areas AS (
    SELECT election_year, office, statefp, countyfp,
           CASE WHEN statefp IS NULL THEN 'all' WHEN countyfp IS NULL THEN 'state'
                ELSE 'county' END AS area_level,
           count(DISTINCT (statefp, cntyvtd)) FILTER (cntyvtd <> '') AS n_vtds,
           coalesce(sum(votes), 0)::BIGINT AS total_votes,
           coalesce(sum(votes) FILTER (party = 'D'), 0)::BIGINT AS dem_votes,
           coalesce(sum(votes) FILTER (party = 'R'), 0)::BIGINT AS rep_votes
    FROM election_returns
    WHERE office IN ('President', 'Governor')
    GROUP BY election_year, office, ROLLUP (statefp, countyfp)
)
SELECT *,
       coalesce((200 * dem_votes + total_votes) // nullif(2 * total_votes, 0), 0)::INT AS dem_perc,
       coalesce((200 * rep_votes + total_votes) // nullif(2 * total_votes, 0), 0)::INT AS rep_perc
FROM areas
