-- Each tract with the first line that the survey of its year has for it.
WITH split AS (
    SELECT line_id, survey_year,
           regexp_extract_all(
               regexp_replace(line_text, '^\x{FEFF}|\r$', '', 'g') || ',',
               '("(?:[^"]|"")*"|[^,]*),', 1) AS cells
    FROM survey_lines
), data_lines AS (
    SELECT line_id, survey_year,
           [if(c LIKE '"%"', replace(c[2:-2], '""', '"'), c) FOR c IN cells] AS field,
           [if(regexp_full_match(c, '[0-9]+'), try_cast(c AS BIGINT), NULL) FOR c IN field]
               AS number
    FROM split
    WHERE len(cells) = 9 AND field[1] NOT IN ('GEO.id', 'Id')
), tracts AS (
    SELECT 2012 AS vintage, geoid FROM tracts_2012 UNION ALL SELECT 2010, geoid10 FROM tracts_2010
)
SELECT vintage, geoid, count(line_id)::INT AS n_matches, min(line_id) AS line_id,
       arg_min(number, line_id)[4] AS total_est, arg_min(number, line_id)[8] AS hispanic_est
FROM tracts LEFT JOIN data_lines ON survey_year = vintage AND field[2] = geoid
GROUP BY ALL
