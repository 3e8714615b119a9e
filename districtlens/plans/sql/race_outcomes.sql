-- Winner, runner-up and margin of each House race, and whether the seat changed party.
WITH parties AS (
    SELECT statefp, election_year, office, candidate, party,
           coalesce(sum(votes), 0)::BIGINT AS votes, count(*) AS n_rows
    FROM election_returns
    WHERE regexp_full_match(office, 'U\.S\. Rep [0-9]+')
    GROUP BY ALL
), candidates AS (
    SELECT statefp, election_year, office, candidate, sum(votes)::BIGINT AS votes,
           first(party ORDER BY n_rows DESC, party) FILTER (party IS NOT NULL) AS party
    FROM parties
    GROUP BY ALL
), races AS (
    SELECT statefp, election_year, office, candidate AS winner, party AS winner_party,
           lead(candidate) OVER standings AS runner_up,
           votes - lead(votes, 1, 0) OVER standings AS margin,
           (sum(votes) OVER (PARTITION BY statefp, election_year, office))::BIGINT AS total_votes
    FROM candidates
    WINDOW standings AS (PARTITION BY statefp, election_year, office ORDER BY votes DESC, candidate)
    QUALIFY row_number() OVER standings = 1
)
SELECT race.*, race.winner_party <> earlier.winner_party AS flipped
FROM races race
LEFT JOIN races earlier ON earlier.statefp = race.statefp AND earlier.office = race.office
    AND earlier.election_year = race.election_year - 2
