-- Each tract's Hispanic share and its margin in both surveys.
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
), firsts AS (
    SELECT survey_year, field[2] AS geoid2, number[4] AS t, number[8] / nullif(number[4], 0) AS p,
           if(field[5] IN ('*****', '$*****'), 0, number[5])::DOUBLE AS mt,
           if(field[9] IN ('*****', '$*****'), 0, number[9])::DOUBLE AS mh
    FROM data_lines
    QUALIFY row_number() OVER (PARTITION BY survey_year, field[2] ORDER BY line_id) = 1
), shares AS (
    SELECT survey_year, geoid2, p, mh * mh - p * p * (mt * mt) AS difference,
           sqrt(if(difference < 0, mh * mh + p * p * (mt * mt), difference)) / t AS moe
    FROM firsts
    WHERE t > 0 AND p + mt + mh IS NOT NULL
)
SELECT geoid2, a.p AS share_2010, a.moe AS moe_2010, b.p AS share_2012, b.moe AS moe_2012,
       abs(a.p - b.p) > sqrt(a.moe * a.moe + b.moe * b.moe) AS significant
FROM shares a JOIN shares b USING (geoid2)
WHERE a.survey_year = 2010 AND b.survey_year = 2012
