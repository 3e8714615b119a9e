-- Each House race against the top race, in the voting districts that have just that House race.
WITH marked AS (
    SELECT *, regexp_full_match(office, 'U\.S\. Rep [0-9]+') AS is_house,
           office IN ('President', 'Governor') AS is_top,
           CASE party WHEN 'D' THEN votes WHEN 'R' THEN -votes END AS dem_lead
    FROM election_returns
    WHERE cntyvtd <> ''
), vtds AS (
    SELECT statefp, election_year, cntyvtd, min(office) FILTER (is_house) AS house_office,
           coalesce(sum(votes) FILTER (is_house), 0) AS house,
           coalesce(sum(votes) FILTER (is_top), 0) AS top,
           sum(dem_lead) FILTER (is_house) * sum(dem_lead) FILTER (is_top) < 0 AS is_split
    FROM marked
    GROUP BY ALL
    HAVING bool_or(is_top) AND count(DISTINCT office) FILTER (is_house) = 1
)
SELECT statefp, election_year, house_office AS office, count(*) AS n_vtds,
       sum(house)::BIGINT AS house_votes, sum(top)::BIGINT AS top_votes,
       (sum(top) - sum(house)) / nullif(sum(top), 0) AS rolloff,
       count(*) FILTER (is_split) AS n_split
FROM vtds
GROUP BY ALL
