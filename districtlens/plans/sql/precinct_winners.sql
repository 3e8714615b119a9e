-- The leading party of each voting district in each race.
WITH parties AS (
    SELECT statefp, election_year, office, cntyvtd, party, coalesce(sum(votes), 0)::BIGINT AS votes
    FROM election_returns
    WHERE cntyvtd <> ''
    GROUP BY ALL
), contests AS (
    SELECT statefp, election_year, office, cntyvtd, sum(votes)::BIGINT AS total_votes,
           arg_max(party, votes) FILTER (party IS NOT NULL) AS leader,
           coalesce((max(votes, 2) FILTER (party IS NOT NULL))[1], 0) AS best,
           coalesce((max(votes, 2) FILTER (party IS NOT NULL))[2], 0) AS next_best
    FROM parties
    GROUP BY ALL
)
SELECT statefp, election_year, office, cntyvtd, total_votes,
       CASE WHEN best = 0 THEN NULL WHEN best = next_best THEN 'tie' ELSE leader END AS winner,
       best AS winner_votes, best - next_best AS margin
FROM contests
