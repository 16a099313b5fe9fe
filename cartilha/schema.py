"""Schemas, column names and constants for the assessment tables.

Table and column names are in Portuguese to match the source data. See the README for a glossary.
"""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Minimum score for a student to be classified as literate.
CUT_SCORE = 743

# Lower bounds of proficiency levels 1 to 8; lower scores are level 0.
LEVEL_BOUNDS = range(650, 826, 25)
LEVEL_SHARES = [
    f"proporcao_aluno_nivel_{level}" for level in range(len(LEVEL_BOUNDS) + 1)
]

TARGET_PREFIX = "meta_alfabetizacao_"
FINAL_TARGET_YEAR = 2030
TARGETS = [f"{TARGET_PREFIX}{year}" for year in range(2024, FINAL_TARGET_YEAR + 1)]

# Decoded labels that the indicators depend on.
LITERATE = "Sim"
PRESENT = "Presente"
MUNICIPAL_NETWORK = "Municipal"
STATE_NETWORK = "Estadual"

# Update event types.
INDICATOR_UPDATE = "atualizacao_indicador_municipio"
TARGET_UPDATE = "atualizacao_meta_municipio"
MEASUREMENT = "nova_medicao_desempenho"

STUDENT_KEY = ["id_aluno", "ano"]
MUNICIPALITY_YEAR = ["id_municipio", "ano"]
STATE_YEAR = ["sigla_uf", "ano"]

STUDENT_COLUMNS = [
    "ano",
    "id_municipio",
    "id_escola",
    "id_aluno",
    "caderno",
    "serie",
    "rede",
    "presenca",
    "preenchimento_caderno",
    "alfabetizado",
    "proficiencia",
    "peso_aluno",
]
EVENT_FIELDS = [
    "event_id",
    "event_type",
    "event_timestamp",
    "uf_sigla",
    "ano",
    "taxa_alfabetizacao",
    "meta_pactuada",
]

_MEASURES = [
    "proficiencia",
    "peso_aluno",
    "taxa_alfabetizacao",
    "media_portugues",
    "percentual_participacao",
    "meta_pactuada",
    *LEVEL_SHARES,
    *TARGETS,
]
_TYPES = {
    **dict.fromkeys(["ano", "nivel_alfabetizacao", "entrega_id"], LongType()),
    **dict.fromkeys(["extraido_em", "recebido_em"], TimestampType()),
    **dict.fromkeys(_MEASURES, DoubleType()),
}


def schema_of(*columns: str) -> StructType:
    """Build a schema for `columns`. Each has the same type in all tables, string by default."""
    return StructType(
        [StructField(name, _TYPES.get(name, StringType())) for name in columns]
    )


_RESULT_COLUMNS = [
    "serie",
    "rede",
    "taxa_alfabetizacao",
    "media_portugues",
    *LEVEL_SHARES,
]
_TARGET_TABLE_COLUMNS = ["rede", "taxa_alfabetizacao", *TARGETS]

EVENT_SCHEMA = schema_of(*EVENT_FIELDS)

SOURCE_SCHEMAS = {
    "alunos": schema_of(*STUDENT_COLUMNS),
    "alunos_historico": schema_of(*STUDENT_COLUMNS),
    "alunos_cargas": schema_of("extraido_em", *STUDENT_COLUMNS),
    "municipio": schema_of("ano", "id_municipio", *_RESULT_COLUMNS),
    "uf": schema_of("ano", "sigla_uf", *_RESULT_COLUMNS),
    "meta_alfabetizacao_municipio": schema_of(
        "ano",
        "id_municipio",
        *_TARGET_TABLE_COLUMNS,
        "nivel_alfabetizacao",
        "percentual_participacao",
    ),
    "meta_alfabetizacao_uf": schema_of(
        "ano", "sigla_uf", *_TARGET_TABLE_COLUMNS, "percentual_participacao"
    ),
    "meta_alfabetizacao_brasil": schema_of(
        "ano", *_TARGET_TABLE_COLUMNS, "percentual_participacao"
    ),
    "dicionario": schema_of("id_tabela", "nome_coluna", "chave", "valor"),
    "diretorio_municipio": schema_of("id_municipio", "nome", "sigla_uf"),
    "diretorio_uf": schema_of("sigla", "nome", "regiao"),
    "streaming_eventos": schema_of("entrega_id", "recebido_em", *EVENT_FIELDS),
    "arquivos_eventos": schema_of("caminho", "conteudo"),
}
