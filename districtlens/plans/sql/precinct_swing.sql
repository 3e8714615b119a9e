-- Each voting district's two-party House share against that of two years earlier.
WITH shares AS (
    SELECT statefp, cntyvtd, election_year,
           coalesce(sum(votes) FILTER (party = 'D'), 0)::BIGINT AS d,
           coalesce(sum(votes) FILTER (party = 'R'), 0)::BIGINT AS r,
           d / nullif(d + r, 0) AS dem_share,
           CASE WHEN d > r THEN 'D' WHEN r > d THEN 'R' ELSE 'tie' END AS leader
    FROM election_returns
    WHERE regexp_full_match(office, 'U\.S\. Rep [0-9]+') AND cntyvtd <> ''
    GROUP BY statefp, cntyvtd, election_year
    HAVING d + r > 0
)
SELECT s.statefp, s.cntyvtd, s.election_year, s.dem_share, p.dem_share AS prior_share,
       s.dem_share - p.dem_share AS swing, s.leader, p.leader AS prior_leader,
       s.leader || p.leader IN ('DR', 'RD') AS flipped
FROM shares s
JOIN shares p
    ON p.statefp = s.statefp AND p.cntyvtd = s.cntyvtd AND p.election_year = s.election_year - 2
