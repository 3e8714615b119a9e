-- Seats, wasted votes and the mean and median share of each state's House races.
WITH races AS (
    SELECT statefp, election_year, office,
           coalesce(sum(votes) FILTER (party = 'D'), 0)::BIGINT AS d,
           coalesce(sum(votes) FILTER (party = 'R'), 0)::BIGINT AS r
    FROM election_returns
    WHERE regexp_full_match(office, 'U\.S\. Rep [0-9]+')
    GROUP BY ALL
)
SELECT statefp, election_year, count(*)::INT AS n_races,
       (count(*) FILTER (d > r))::INT AS dem_seats, (count(*) FILTER (r > d))::INT AS rep_seats,
       sum(CASE WHEN d > r THEN (d - (d + r) / 2) - r
                WHEN r > d THEN d - (r - (d + r) / 2) ELSE 0 END) / sum(d + r) AS gap,
       avg(d / (d + r)) AS mean_share, median(d / (d + r)) AS median_share
FROM races
WHERE d + r > 0
GROUP BY ALL
