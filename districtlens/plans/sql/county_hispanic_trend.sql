-- Each county's Hispanic share in the yearly estimates and then in the census.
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
), estimated AS (
    SELECT statefp, countyfp, estimate_year AS data_year, sum(population)::BIGINT AS population,
           sum(if(ethnicity = 2, population, 0))::BIGINT AS hispanic
    FROM cells
    GROUP BY ALL
), counted AS (
    SELECT county[1:4], county[5:7], 2010, coalesce(sum(d001), 0)::BIGINT,
           (SELECT coalesce(sum(h.d001), 0)::BIGINT
            FROM (SELECT DISTINCT geoid2, d001 FROM census_hispanic) h WHERE h.geoid2[1:7] = county)
    FROM (SELECT DISTINCT geoid2, geoid2[1:7] AS county, d001 FROM census_total)
    WHERE county IN (SELECT statefp || countyfp FROM estimated)
    GROUP BY county
), years AS (
    SELECT *, hispanic / nullif(population, 0) AS hispanic_share
    FROM (SELECT * FROM estimated UNION ALL SELECT * FROM counted)
)
SELECT *, hispanic_share - lag(hispanic_share) OVER in_order AS share_change
FROM years
WINDOW in_order AS (PARTITION BY statefp, countyfp ORDER BY data_year)
