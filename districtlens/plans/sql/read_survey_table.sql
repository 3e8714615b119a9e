-- The data lines of the survey downloads, typed.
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
)
SELECT line_id, survey_year, field[2] AS geoid2, field[3] AS geo_label,
       number[4] AS total_est, number[5] AS total_moe,
       number[6] AS other_est, number[7] AS other_moe,
       number[8] AS hispanic_est, number[9] AS hispanic_moe
FROM data_lines
