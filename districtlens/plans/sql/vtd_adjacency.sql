-- Pairs of voting district features with a common point, and the length of their common segments.
WITH rings AS (
    SELECT fid, unnest(flatten(geom)) AS ring FROM vtd_shapes
), steps AS (
    SELECT fid, unnest(ring[:-2]) AS p, unnest(ring[2:]) AS q FROM rings
), pieces AS (
    SELECT fid, least(p, q) AS p, greatest(p, q) AS q FROM steps UNION SELECT fid, p, p FROM steps
)
SELECT a.fid AS fid_a, b.fid AS fid_b, if(bool_or(a.p <> a.q), 'border', 'corner') AS contact,
       sum(sqrt(pow(a.q.x - a.p.x, 2) + pow(a.q.y - a.p.y, 2))) AS shared_m
FROM pieces a JOIN pieces b ON a.p = b.p AND a.q = b.q AND a.fid < b.fid
GROUP BY ALL
