-- uses: student_labels
SELECT a.* REPLACE (
    s.valor AS serie, r.valor AS rede, p.valor AS presenca,
    c.valor AS preenchimento_caderno, l.valor AS alfabetizado
)
FROM alunos a
LEFT JOIN student_labels s ON s.nome_coluna = 'serie' AND s.chave = a.serie
LEFT JOIN student_labels r ON r.nome_coluna = 'rede' AND r.chave = a.rede
LEFT JOIN student_labels p ON p.nome_coluna = 'presenca' AND p.chave = a.presenca
LEFT JOIN student_labels c
    ON c.nome_coluna = 'preenchimento_caderno' AND c.chave = a.preenchimento_caderno
LEFT JOIN student_labels l ON l.nome_coluna = 'alfabetizado' AND l.chave = a.alfabetizado
