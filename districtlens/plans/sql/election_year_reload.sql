-- House results as of election night, except that those of 2014 include their late returns.
WITH loaded AS (
    SELECT * FROM election_returns
    QUALIFY election_year = 2014 OR epoch_us(reported_at)
        < min(epoch_us(reported_at)) OVER (PARTITION BY election_year) + 86400000000
)
SELECT statefp, election_year, office, cntyvtd, coalesce(sum(votes), 0)::BIGINT AS total_votes,
       coalesce(sum(votes) FILTER (party = 'D'), 0)::BIGINT AS dem_votes,
       coalesce(sum(votes) FILTER (party = 'R'), 0)::BIGINT AS rep_votes,
       if(election_year = 2014, 2, 1) AS load_no
FROM loaded
WHERE regexp_full_match(office, 'U\.S\. Rep [0-9]+') AND cntyvtd <> ''
GROUP BY ALL
