-- House results per voting district, with resent reports counted once.
WITH totals AS (
    SELECT statefp, election_year, office, cntyvtd, coalesce(sum(votes), 0)::BIGINT AS total_votes,
           coalesce(sum(votes) FILTER (party = 'R'), 0)::BIGINT AS rep_votes,
           coalesce(sum(votes) FILTER (party = 'D'), 0)::BIGINT AS dem_votes,
           max(reported_at) AS last_reported
    FROM (SELECT DISTINCT * FROM election_returns)
    WHERE regexp_full_match(office, 'U\.S\. Rep [0-9]+') AND cntyvtd <> ''
    GROUP BY ALL
)
SELECT * EXCLUDE (last_reported),
       coalesce((200 * rep_votes + total_votes) // nullif(2 * total_votes, 0), 0)::INT AS rep_perc,
       coalesce((200 * dem_votes + total_votes) // nullif(2 * total_votes, 0), 0)::INT AS dem_perc,
       last_reported
FROM totals
