-- Top race votes and newly reporting voting districts by quarter hour.
WITH reports AS (
    SELECT *, to_timestamp(epoch_us(reported_at) // 900000000 * 900) AS window_start,
           reported_at = min(reported_at) OVER (PARTITION BY statefp, election_year, cntyvtd)
               AS is_first
    FROM election_returns
    WHERE office IN ('President', 'Governor')
), windows AS (
    SELECT statefp, election_year, window_start, coalesce(sum(votes), 0)::BIGINT AS votes,
           count(DISTINCT cntyvtd) FILTER (is_first AND cntyvtd <> '') AS new_vtds
    FROM reports
    GROUP BY ALL
)
SELECT *, (sum(votes) OVER so_far)::BIGINT AS votes_so_far,
       (sum(new_vtds) OVER so_far)::BIGINT AS vtds_so_far
FROM windows
WINDOW so_far AS (PARTITION BY statefp, election_year ORDER BY window_start)
