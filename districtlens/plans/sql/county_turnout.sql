-- Each county's top race votes against the adults of its fully counted tracts.
WITH tracts AS (
    SELECT DISTINCT is_hispanic, geoid2,
           d007 + d008 + d009 + d010 + d011 + d012 + d013 + d014 + d015 + d016 + d017 + d018 +
           d019 + d020 + d021 + d022 + d023 + d024 + d025 + d031 + d032 + d033 + d034
           + d035 + d036 + d037 + d038 + d039 + d040 + d041 + d042 + d043 + d044 +
           d045 + d046 + d047 + d048 + d049 AS n
    FROM (SELECT false AS is_hispanic, * FROM census_total
          UNION ALL SELECT true, * FROM census_hispanic)
), counties AS (
    SELECT geoid2[1:4] AS statefp, geoid2[5:7] AS countyfp,
           sum(t.n) AS n_all, sum(h.n) AS n_hispanic
    FROM tracts t JOIN tracts h USING (geoid2)
    WHERE h.is_hispanic AND NOT t.is_hispanic AND t.n IS NOT NULL AND h.n IS NOT NULL
    GROUP BY ALL
), ballots AS (
    SELECT statefp, countyfp, election_year, coalesce(sum(votes), 0)::BIGINT AS votes
    FROM election_returns
    WHERE office IN ('President', 'Governor')
    GROUP BY ALL
)
SELECT ballots.*, coalesce(n_all, 0)::BIGINT AS adults,
       coalesce(n_hispanic, 0)::BIGINT AS hispanic_adults,
       votes / nullif(n_all, 0) AS turnout, n_hispanic / nullif(n_all, 0) AS hispanic_share
FROM ballots LEFT JOIN counties USING (statefp, countyfp)
