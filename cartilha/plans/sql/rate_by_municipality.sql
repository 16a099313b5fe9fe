-- uses: municipal_counts
SELECT
    id_municipio, ano, rounded_percent(literate, students) AS taxa_alfabetizacao_calculada,
    total_alunos
FROM municipal_counts
