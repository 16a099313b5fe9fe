-- uses: municipality_schools, clean_municipality_results
WITH known AS (FROM municipality_schools SEMI JOIN clean_municipality_results USING (id_municipio)),
orphans AS (FROM municipality_schools ANTI JOIN clean_municipality_results USING (id_municipio)),
best AS (
    SELECT o.id_municipio AS orphan_code, k.id_municipio AS successor_code, count(*) AS shared
    FROM orphans o JOIN known k USING (id_escola)
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY orphan_code ORDER BY shared DESC, successor_code) = 1
)
SELECT orphan_code, schools, successor_code, coalesce(shared, 0) AS shared_schools
FROM (SELECT id_municipio AS orphan_code, count(id_escola) AS schools FROM orphans GROUP BY 1)
LEFT JOIN best USING (orphan_code)
WHERE orphan_code IS NOT NULL
