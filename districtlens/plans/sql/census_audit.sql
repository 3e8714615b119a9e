-- The faults of each tract in each census table. d is the list of a row's 49 cells.
WITH census AS (
    SELECT 'census_total' AS table_name, geoid2, [*COLUMNS('^d0')] AS d FROM census_total
    UNION ALL
    SELECT 'census_hispanic', geoid2, [*COLUMNS('^d0')] FROM census_hispanic
), expected AS (
    SELECT unnest(['census_total', 'census_hispanic']) AS table_name, geoid2
    FROM (SELECT geoid2 FROM census UNION SELECT geoid10 FROM tracts_2010)
)
SELECT *, 'missing' AS fault FROM expected ANTI JOIN census USING (table_name, geoid2)
UNION SELECT table_name, geoid2, 'repeated' FROM census GROUP BY ALL HAVING count(*) > 1
UNION SELECT table_name, geoid2, 'null_cell' FROM census WHERE list_count(d) < 49
UNION SELECT table_name, geoid2, 'male_sum' FROM census
      WHERE list_count(d[3:25]) = 23 AND d[2] <> list_sum(d[3:25])
UNION SELECT table_name, geoid2, 'female_sum' FROM census
      WHERE list_count(d[27:49]) = 23 AND d[26] <> list_sum(d[27:49])
UNION SELECT table_name, geoid2, 'total_sum' FROM census WHERE d[1] <> d[2] + d[26]
UNION SELECT h.table_name, geoid2, 'above_total' FROM census h JOIN census t USING (geoid2)
      WHERE h.table_name = 'census_hispanic' AND t.table_name = 'census_total'
        AND list_bool_or([h.d[i] > t.d[i] FOR i IN range(1, 50)])
