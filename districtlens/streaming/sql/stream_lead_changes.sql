-- The times at which a House race got its first leader or a new one.
WITH standings AS (
    SELECT DISTINCT statefp, election_year, office, reported_at,
           coalesce(sum(if(party = 'D', votes, 0)) OVER so_far, 0)::BIGINT AS dem_votes,
           coalesce(sum(if(party = 'R', votes, 0)) OVER so_far, 0)::BIGINT AS rep_votes
    FROM election_returns
    WHERE regexp_full_match(office, 'U\.S\. Rep [0-9]+')
    WINDOW so_far AS (PARTITION BY statefp, election_year, office ORDER BY reported_at)
)
SELECT statefp, election_year, office, reported_at,
       if(dem_votes > rep_votes, 'D', 'R') AS leader, dem_votes, rep_votes
FROM standings
WHERE dem_votes <> rep_votes
QUALIFY leader IS DISTINCT FROM
    lag(leader) OVER (PARTITION BY statefp, election_year, office ORDER BY reported_at)
