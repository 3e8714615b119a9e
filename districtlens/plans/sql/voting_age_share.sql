-- The Hispanic share of each tract's adults.
WITH adults AS (
    SELECT DISTINCT is_hispanic, geoid2, geodisplaylabel,
           d007 + d008 + d009 + d010 + d011 + d012 + d013 + d014 + d015 + d016 + d017 + d018 +
           d019 + d020 + d021 + d022 + d023 + d024 + d025 + d031 + d032 + d033 + d034
           + d035 + d036 + d037 + d038 + d039 + d040 + d041 + d042 + d043 + d044 +
           d045 + d046 + d047 + d048 + d049 AS n
    FROM (SELECT false AS is_hispanic, * FROM census_total
          UNION ALL SELECT true, * FROM census_hispanic)
)
SELECT t.geoid2, t.geodisplaylabel, t.n AS total_over_18_pop, h.n AS hispanic_over_18_pop,
       coalesce((200 * h.n + t.n) // nullif(2 * t.n, 0), 0)::INT AS hispanic_pop_perc
FROM adults t LEFT JOIN adults h ON h.is_hispanic AND h.geoid2 = t.geoid2
WHERE NOT t.is_hispanic
