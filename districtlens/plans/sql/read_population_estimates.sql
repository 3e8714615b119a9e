-- The first well-formed line of each cell of the county estimates.
WITH lines AS (
    SELECT line_id, regexp_replace(line_text, '\r$', '') AS line,
           [line[1:2], line[3:6], line[7:9], line[11:12],
            line[14:14], line[16:16], line[17:23]] AS field,
           [if(regexp_full_match(f, ' *[0-9]+'), f::INT, NULL) FOR f IN field] AS number
    FROM estimate_lines
), cells AS (
    SELECT 1900 + number[1] AS estimate_year,
           printf('%04d', number[2]) AS statefp, printf('%03d', number[3]) AS countyfp,
           number[4] AS age_group, number[5] AS race_sex, number[6] AS ethnicity,
           arg_min(number[7], line_id)::BIGINT AS population
    FROM lines
    WHERE length(line) = 23 AND list_count(number) = 7
      AND number[4] <= 18 AND number[5] BETWEEN 1 AND 8 AND number[6] IN (1, 2)
    GROUP BY ALL
)
SELECT * FROM cells
