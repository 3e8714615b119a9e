-- The tracts of both vintages under common column names.
WITH tracts AS (
    SELECT 2012 AS vintage, geoid, statefp, countyfp, tractce, namelsad, aland, awater,
           intptlat, intptlon, geom
    FROM tracts_2012
    UNION ALL
    SELECT 2010, geoid10, statefp10, countyfp10, tractce10, namelsad10, aland10, awater10,
           intptlat10, intptlon10, geom
    FROM tracts_2010
)
SELECT * EXCLUDE (intptlat, intptlon, geom), intptlat::DOUBLE AS lat, intptlon::DOUBLE AS lon,
       coalesce(len(flatten(flatten(geom))), 0) AS n_points
FROM tracts
