-- Votes and whole percentages per election and voting district in one House race.
WITH totals AS (
    SELECT statefp, election_year, nullif(cntyvtd, '') AS cntyvtd,
           sum(votes)::BIGINT AS total_votes,
           sum(CASE WHEN party = 'R' THEN votes ELSE 0 END)::BIGINT AS rep_votes,
           sum(CASE WHEN party = 'D' THEN votes ELSE 0 END)::BIGINT AS dem_votes
    FROM election_returns
    WHERE office = 'U.S. Rep 27'
    GROUP BY ALL
)
SELECT *,
       coalesce((200 * rep_votes + total_votes) // nullif(2 * total_votes, 0), 0)::INT AS rep_perc,
       coalesce((200 * dem_votes + total_votes) // nullif(2 * total_votes, 0), 0)::INT AS dem_perc
FROM totals
