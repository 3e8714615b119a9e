-- Each voting district's countrywide rank and vote percentile in the top race.
WITH vtds AS (
    SELECT election_year, office, statefp, cntyvtd,
           sum(votes) FILTER (party IN ('D', 'R')) AS major,
           coalesce(sum(votes) FILTER (party = 'D'), 0) / nullif(major, 0) AS dem_share
    FROM election_returns
    WHERE office IN ('President', 'Governor') AND cntyvtd <> ''
    GROUP BY election_year, office, statefp, cntyvtd
    HAVING major > 0
)
SELECT election_year, office, statefp, cntyvtd, dem_share, rank() OVER scale AS share_rank,
       100 * sum(major) OVER scale / sum(major) OVER (PARTITION BY election_year, office)
           AS vote_percentile
FROM vtds
WINDOW scale AS (PARTITION BY election_year, office ORDER BY dem_share)
