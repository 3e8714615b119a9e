-- Party shares in House races: exact, with halves up, and with halves as once published.
WITH shares AS (
    SELECT statefp, election_year, office, cntyvtd, major AS party,
           coalesce(sum(votes) FILTER (party = major), 0)::BIGINT AS part,
           coalesce(sum(votes), 0)::BIGINT AS total
    FROM (SELECT *, unnest(['D', 'R']) AS major FROM election_returns)
    WHERE regexp_full_match(office, 'U\.S\. Rep [0-9]+') AND cntyvtd <> ''
    GROUP BY ALL
)
SELECT * EXCLUDE (part, total), 100 * part / nullif(total, 0) AS exact_perc,
       coalesce((200 * part + total) // nullif(2 * total, 0), 0)::INT AS whole_perc,
       CASE WHEN 200 * part = (2 * whole_perc - 1) * total AND whole_perc - 1 IN (
                12, 13, 17, 20, 22, 25, 27, 30, 32, 35, 37, 40, 41, 45, 46, 50, 51, 55,
                56, 60, 61, 65, 66, 70, 71, 75, 76, 81, 83, 86, 88, 91, 93, 96, 98)
            THEN whole_perc - 1 ELSE whole_perc END AS legacy_perc
FROM shares
