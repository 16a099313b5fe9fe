SELECT DISTINCT id_municipio, nome FROM diretorio_municipio
