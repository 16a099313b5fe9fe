-- uses: municipality_schools
WITH RECURSIVE pairs AS (
    FROM municipality_schools
    WHERE regexp_full_match(id_municipio, '[0-9]{7}') AND id_municipio <> '0000000'
),
links AS (
    SELECT DISTINCT a.id_municipio AS here, b.id_municipio AS there
    FROM pairs a JOIN pairs b USING (id_escola)
),
reachable (id_municipio, here) AS (
    SELECT id_municipio, id_municipio FROM pairs
    UNION
    SELECT id_municipio, there FROM reachable JOIN links USING (here)
)
SELECT id_municipio, min(here) AS area_code, count(DISTINCT here) AS area_size
FROM reachable
GROUP BY id_municipio
