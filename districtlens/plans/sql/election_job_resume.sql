-- The size of each stage's output, and the run that writes it when the first stops halfway.
WITH race AS (
    SELECT statefp, election_year, nullif(cntyvtd, '') AS cntyvtd, count(*) AS n_returns
    FROM election_returns
    WHERE office = 'U.S. Rep 27'
    GROUP BY ALL
), sizes AS (
    SELECT election_year, sum(n_returns)::BIGINT AS n_returns, count(*) AS n_results,
           coalesce(sum(n_features), 0)::BIGINT AS n_matched
    FROM race
    LEFT JOIN (SELECT statefp, cntyvtd, count(*) AS n_features FROM vtd_shapes GROUP BY ALL)
        USING (statefp, cntyvtd)
    GROUP BY ALL
)
SELECT 'districts' AS stage, election_year, 1 AS run_no, n_returns AS n_rows FROM sizes
UNION ALL SELECT 'votes', election_year, 1, n_results FROM sizes
UNION ALL SELECT 'percent', election_year, 1, n_results FROM sizes
UNION ALL SELECT 'shapes', election_year, 2, (SELECT count(*) FROM vtd_shapes) FROM sizes
UNION ALL SELECT 'shapes-filter', election_year, 2, n_matched FROM sizes
UNION ALL SELECT 'output', election_year, 2, n_matched FROM sizes
