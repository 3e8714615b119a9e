-- Persons and Hispanic persons by county, sex and age band.
WITH total AS (
    SELECT DISTINCT geoid2, cell[2:]::INT AS cell_no, n
    FROM census_total UNPIVOT INCLUDE NULLS (n FOR cell IN (COLUMNS('^d0')))
), hispanic AS (
    SELECT DISTINCT geoid2, cell[2:]::INT AS cell_no, n
    FROM census_hispanic UNPIVOT (n FOR cell IN (COLUMNS('^d0')))
), bands AS (
    SELECT geoid2[1:4] AS statefp, geoid2[5:7] AS countyfp,
           if(cell_no < 26, 'male', 'female') AS sex,
           [0, 5, 10, 15, 18, 20, 21, 22, 25, 30, 35, 40,
            45, 50, 55, 60, 62, 65, 67, 70, 75, 80, 85][(cell_no - 2) % 24] AS age_from,
           count(t.n + h.n) AS n_tracts,
           coalesce(sum(t.n) FILTER (h.n IS NOT NULL), 0)::BIGINT AS persons,
           coalesce(sum(h.n) FILTER (t.n IS NOT NULL), 0)::BIGINT AS hispanic_persons
    FROM total t LEFT JOIN hispanic h USING (geoid2, cell_no)
    WHERE cell_no NOT IN (1, 2, 26)
    GROUP BY ALL
)
SELECT *, hispanic_persons / nullif(persons, 0) AS hispanic_share FROM bands
