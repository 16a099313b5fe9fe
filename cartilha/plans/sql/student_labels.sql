SELECT * FROM dicionario WHERE id_tabela = 'alunos'
