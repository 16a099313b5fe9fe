"""Copy the source tables and inject extra dirty data. All injected values are synthetic."""

import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from cartilha.schema import SOURCE_SCHEMAS
from tests.support import NAN, write_source_tables

_NON_NULLABLE_COLUMNS = {
    "extraido_em",
    "entrega_id",
    "recebido_em",
    "caminho",
    "conteudo",
}
_EDGE_CASE_STATE_CODES = ["", " av ", "\tBq\n", "??"]
_EDGE_CASE_VALUES = {
    "ano": [1999, 2027, 2030, 2031],
    "id_municipio": ["", " ", "-12", "+", "712408", " 0712408　", "123456789", "n/d"],
    "id_escola": ["", "0"],
    "id_aluno": ["", "0"],
    "caderno": ["", "x" * 3_000],
    "rede": ["9", " 3"],
    "alfabetizado": ["2", "9"],
    "sigla": _EDGE_CASE_STATE_CODES,
    "sigla_uf": _EDGE_CASE_STATE_CODES,
    "uf_sigla": _EDGE_CASE_STATE_CODES,
    "nome": ["", "Zé"],
    "proficiencia": [NAN, math.inf, -math.inf, 0.0, 743.0, 650.0, 825.0, -5.0],
    "peso_aluno": [NAN, math.inf, 0.0, -1.0, 40.0],
    "taxa_alfabetizacao": [NAN, -0.01, 0.0, 100.0, 100.01],
    "meta_pactuada": [NAN, 0.0, 100.0, 250.0],
    "meta_alfabetizacao_2025": [NAN, -3.0, 101.0],
    "meta_alfabetizacao_2030": [NAN, 5.0],
    "proporcao_aluno_nivel_4": [NAN, 70.0],
    "event_id": [""],
    "event_type": ["", "Nova_medicao_desempenho"],
    "event_timestamp": [
        "2026-11-05T23:59:59.999999-03:00",
        "2026-11-05T00:00:00Z",
        "2026-11-05T10:00:00.5+23:30",
        "1969-12-31T23:59:59.5Z",
        "2026-02-30T10:00:00Z",
        "2026-11-05T24:00:00Z",
        "2026-11-05T10:00:00",
        "2026-11-05T10:00:00Z\n",
        "2026-11-05 10:00:00Z",
    ],
}


def write_edge_case_tables(source_dir: str, output_dir: Path, seed: int = 0) -> str:
    """Copy the tables in `source_dir`, appending corrupted copies of a third of their rows.

    To add skew, one student row is duplicated until it makes up about a third of its table, and
    one placeholder school ID is shared across municipalities.
    """
    rng = random.Random(seed)
    tables = {}
    for name in SOURCE_SCHEMAS:
        rows = pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        table_rng = random.Random(seed) if name == "alunos_historico" else rng
        corrupted_rows = [
            _corrupt_row(row, table_rng)
            for row in table_rng.sample(rows, len(rows) // 3)
        ]
        tables[name] = rows if name == "arquivos_eventos" else rows + corrupted_rows

    students = tables["alunos"]
    students += [
        row | {"id_escola": "placeholder"} for row in rng.sample(students, 600)
    ]
    students += [students[0]] * (len(students) // 2)
    for delivery_id, delivery in enumerate(tables["streaming_eventos"]):
        delivery["entrega_id"] = delivery_id
    return write_source_tables(output_dir, **tables)


def _corrupt_row(row: dict, rng: random.Random) -> dict:
    columns = [
        name
        for name in row
        if name not in _NON_NULLABLE_COLUMNS and rng.random() < 0.15
    ]
    return row | {
        name: rng.choice([None, *_EDGE_CASE_VALUES.get(name, [])]) for name in columns
    }
