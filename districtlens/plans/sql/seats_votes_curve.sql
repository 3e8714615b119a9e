-- Each state's two-party share and House seats under uniform swings of up to ten points.
WITH races AS (
    SELECT statefp, election_year, office,
           coalesce(sum(votes) FILTER (party = 'D'), 0)::BIGINT AS d,
           coalesce(sum(votes) FILTER (party = 'R'), 0)::BIGINT AS r
    FROM election_returns
    WHERE regexp_full_match(office, 'U\.S\. Rep [0-9]+')
    GROUP BY ALL
)
SELECT statefp, election_year, swing,
       sum(d + least(greatest(swing * (d + r) / 100, -d), r)) / sum(d + r) AS dem_share,
       count(*) FILTER (swing * (d + r) > 50 * (r - d)) AS dem_seats,
       count(*) FILTER (swing * (d + r) < 50 * (r - d)) AS rep_seats
FROM (SELECT *, unnest(range(-10, 11))::INT AS swing FROM races WHERE d + r > 0)
GROUP BY ALL
