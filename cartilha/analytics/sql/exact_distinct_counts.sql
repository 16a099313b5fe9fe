-- uses: municipality_states
SELECT
    ['state_year', 'state', 'year', 'all'][1 + grouping(sigla_uf, ano)], sigla_uf, ano,
    count(*), count(DISTINCT id_aluno), count(DISTINCT id_escola)
FROM alunos a LEFT JOIN municipality_states s ON s.id_municipio = municipality_key(a.id_municipio)
GROUP BY CUBE (sigla_uf, ano)
