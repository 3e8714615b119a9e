-- The lines of the results file of each state and election.
SELECT statefp, election_year,
       row_number() OVER (PARTITION BY statefp, election_year ORDER BY office, cntyvtd) AS line_no,
       office, cntyvtd, coalesce(sum(votes), 0)::BIGINT AS total_votes,
       coalesce(sum(votes) FILTER (party = 'D'), 0)::BIGINT AS dem_votes,
       coalesce(sum(votes) FILTER (party = 'R'), 0)::BIGINT AS rep_votes
FROM election_returns
WHERE cntyvtd <> ''
GROUP BY statefp, election_year, office, cntyvtd
