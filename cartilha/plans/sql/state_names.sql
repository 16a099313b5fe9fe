SELECT DISTINCT sigla AS sigla_uf, nome FROM diretorio_uf
