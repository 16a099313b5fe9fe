"""Definitions of the lake's six entities and their extraction from the source tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from cartilha.operators.cleaning import normalize
from cartilha.operators.decoding import add_names, decode, decode_distinct
from cartilha.operators.grouping import distinct
from cartilha.schema import SOURCE_SCHEMAS
from cartilha.sources.tables import SourceTables

STATE_RESULTS = "uf"
MUNICIPAL_RESULTS = "municipio"
NATIONAL_TARGETS = "meta_alfabetizacao_brasil"
STATE_TARGETS = "meta_alfabetizacao_uf"
MUNICIPAL_TARGETS = "meta_alfabetizacao_municipio"
STUDENTS = "dados_alunos"


@dataclass(frozen=True)
class Entity:
    """An entity's source table, expected unique key and coded columns."""

    source: str
    key: tuple[str, ...]
    coded: tuple[str, ...] = ()


ENTITIES = {
    STUDENTS: Entity(
        "alunos",
        key=("id_aluno", "ano"),
        coded=("serie", "rede", "presenca", "preenchimento_caderno", "alfabetizado"),
    ),
    MUNICIPAL_RESULTS: Entity(
        MUNICIPAL_RESULTS,
        key=("ano", "id_municipio", "serie", "rede"),
        coded=("serie", "rede"),
    ),
    STATE_RESULTS: Entity(
        STATE_RESULTS, key=("ano", "sigla_uf", "serie", "rede"), coded=("serie", "rede")
    ),
    MUNICIPAL_TARGETS: Entity(MUNICIPAL_TARGETS, key=("ano", "id_municipio", "rede")),
    STATE_TARGETS: Entity(STATE_TARGETS, key=("ano", "sigla_uf", "rede")),
    NATIONAL_TARGETS: Entity(NATIONAL_TARGETS, key=("ano", "rede")),
}

# Maps each geographic key to its name lookup table and the join key in that table.
DIRECTORIES = {
    "id_municipio": ("diretorio_municipio", "id_municipio"),
    "sigla_uf": ("diretorio_uf", "sigla"),
}


def extract(
    sources: SourceTables, entity: str, df: DataFrame | None = None
) -> DataFrame:
    """Extract an entity for Bronze: every source row, with place names added and codes decoded.

    No rows are filtered or cleaned. `df` overrides the entity's source table; it may be a
    streaming DataFrame, and any extra columns are passed through.
    """
    definition = ENTITIES[entity]
    df = _source_rows(sources, entity, df)
    df = _with_place_names(sources, df)
    if not definition.coded:
        return df
    return decode(df, sources["dicionario"], definition.source, definition.coded)


def extract_cleaned(
    sources: SourceTables, entity: str, df: DataFrame | None = None
) -> DataFrame:
    """Extract an entity for Silver. Equivalent to `clean(extract(...))`, but shuffles less."""
    definition = ENTITIES[entity]
    df = _source_rows(sources, entity, df)
    probe = normalize(df.drop(*definition.coded))
    df = normalize(_with_place_names(sources, df))
    if not definition.coded:
        return distinct(df, probe)
    return decode_distinct(
        df, sources["dicionario"], definition.source, definition.coded, probe
    )


def _source_rows(sources: SourceTables, entity: str, df: DataFrame | None) -> DataFrame:
    source = ENTITIES[entity].source
    return sources[source].select(*SOURCE_SCHEMAS[source].names) if df is None else df


def _with_place_names(sources: SourceTables, df: DataFrame) -> DataFrame:
    for key, (directory, directory_key) in DIRECTORIES.items():
        if key in df.columns:
            df = add_names(df, sources[directory], key, directory_key)
    return df
