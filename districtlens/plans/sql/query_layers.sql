-- The voting districts, tracts and population of each county.
SELECT statefp, fips, fename,
       (SELECT count(DISTINCT cntyvtd) FROM vtd_shapes v
        WHERE v.statefp = c.statefp AND v.countyfp = c.fips AND cntyvtd <> '') AS n_vtds,
       (SELECT count(*) FROM tracts_2010
        WHERE statefp10 = c.statefp AND countyfp10 = c.fips) AS n_tracts,
       (SELECT coalesce(sum(d001), 0)::BIGINT
        FROM tracts_2010 JOIN (SELECT DISTINCT geoid2, d001 FROM census_total) ON geoid2 = geoid10
        WHERE statefp10 = c.statefp AND countyfp10 = c.fips) AS population
FROM county_shapes c
