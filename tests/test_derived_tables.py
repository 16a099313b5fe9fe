"""Tests for the jobs that derive tables from Silver: student integration and orphan code repair."""

import json
import random
from pathlib import Path

import pytest

from cartilha.cli import main
from cartilha.operators.small import small_table
from cartilha.plans.full_run import run_lake
from cartilha.plans.gold import MUNICIPAL_INDICATOR
from cartilha.plans.integration import INTEGRATED_STUDENTS, run_integration
from cartilha.plans.repair import APPLIED_CODES, ORIGINAL_CODE, run_repair
from cartilha.plans.silver import SILVER_STUDENTS
from cartilha.quality.recoding import successor_evidence
from cartilha.sources.lake import GOLD, REPAIRED, REPORTS, Lake, MissingTableError
from cartilha.sources.tables import SourceTables
from tests.support import NAN, assert_rows, write_source_tables

A, B, OLD = "0000001", "0000002", "0000009"
DICTIONARY_ENTRIES = [
    ("alunos", "alfabetizado", "1", "Sim"),
    *[(table, "rede", "3", "Municipal") for table in ("alunos", "municipio", "uf")],
    *[(table, "serie", "2", "Segundo") for table in ("alunos", "municipio", "uf")],
]
DICTIONARY_ROWS = [
    dict(zip(["id_tabela", "nome_coluna", "chave", "valor"], row))
    for row in DICTIONARY_ENTRIES
]


def populate_lake(lake: Lake, source_dir: Path, **tables: list[dict]) -> SourceTables:
    sources = SourceTables.at(
        lake.spark,
        write_source_tables(source_dir, dicionario=DICTIONARY_ROWS, **tables),
    )
    run_lake(lake, sources, stages=["bronze", "silver", "gold"])
    return sources


def snapshot_parquet_files(lake: Lake) -> set[tuple[Path, int]]:
    return {
        (file, file.stat().st_mtime_ns) for file in Path(lake.root).rglob("*.parquet")
    }


def read_report(lake: Lake, name: str) -> dict:
    return json.loads(Path(lake.path(REPORTS, f"{name}.json")).read_text())


def test_integration_joins_max_lookup_values_without_duplicating_students(
    lake, tmp_path
):
    cohort = {"ano": 2024, "serie": "2", "rede": "3"}
    municipality = {"id_municipio": A}
    sources = populate_lake(
        lake,
        tmp_path,
        alunos=[
            cohort | municipality | {"id_aluno": "whole"},
            cohort | municipality | {"id_aluno": "no network", "rede": None},
            cohort | municipality | {"id_aluno": "later", "ano": 2025},
            cohort | {"id_aluno": "orphan", "id_municipio": OLD},
            cohort | {"id_aluno": "nowhere"},
        ],
        diretorio_municipio=[
            municipality | {"sigla_uf": state} for state in ("BX", " av")
        ],
        diretorio_uf=[{"sigla": "AV", "regiao": region} for region in ("Sul", "Norte")],
        municipio=[
            cohort
            | municipality
            | {"taxa_alfabetizacao": 120.0, "media_portugues": NAN},
            cohort
            | {
                "id_municipio": "1",
                "taxa_alfabetizacao": 50.0,
                "media_portugues": 740.0,
            },
            cohort | municipality | {"rede": None, "taxa_alfabetizacao": 1.0},
            cohort | {"taxa_alfabetizacao": 2.0},
        ],
        uf=[cohort | {"sigla_uf": "av", "taxa_alfabetizacao": 55.0}],
        meta_alfabetizacao_municipio=[
            municipality | {"ano": 2024, "rede": "a", "meta_alfabetizacao_2024": 60.0},
            municipality | {"ano": 2024, "rede": "b", "meta_alfabetizacao_2024": 61.0},
            municipality
            | {
                "ano": 2023,
                "meta_alfabetizacao_2024": 99.0,
                "meta_alfabetizacao_2025": 99.0,
            },
        ],
        meta_alfabetizacao_uf=[
            {"ano": 2024, "sigla_uf": "AV", "meta_alfabetizacao_2024": 62.0}
        ],
        meta_alfabetizacao_brasil=[
            {"ano": 2024, "meta_alfabetizacao_2024": 63.0},
            {"ano": 2025, "meta_alfabetizacao_2025": NAN},
        ],
    )
    files_before = snapshot_parquet_files(lake)
    report = run_integration(lake, sources)
    main(["job", "integrate-students", "--lake", lake.root, "--sources", str(tmp_path)])

    integrated_df = lake.read(GOLD, INTEGRATED_STUDENTS)
    assert_rows(
        integrated_df.select("id_aluno", *integrated_df.columns[13:]),
        [
            ("whole", "AV", "Norte", 120.0, 740.0, 55.0, None, 61.0, 62.0, 63.0),
            ("no network", "AV", "Norte", None, None, None, None, 61.0, 62.0, 63.0),
            ("later", "AV", "Norte", *[None] * 7),
            ("orphan", *[None] * 8, 63.0),
            ("nowhere", *[None] * 8, 63.0),
        ],
    )
    unmatched_counts = {
        "diretorio_municipio": 2,
        "diretorio_uf": 2,
        "municipio": 4,
        "uf": 4,
        "meta_alfabetizacao_municipio": 3,
        "meta_alfabetizacao_uf": 3,
        "meta_alfabetizacao_brasil": 1,
    }
    assert (
        report
        == read_report(lake, "integration")
        == {"rows": 5, "unmatched_rows": unmatched_counts}
    )
    assert files_before < snapshot_parquet_files(lake)


def test_repair_replaces_only_discontinued_codes_with_unambiguous_successor(
    lake, tmp_path
):
    tied = "0000003"
    half_overlap = "0000004"
    listed = "0000005"
    zeros = "0000000"
    malformed = "000000x"
    schools_by_code = {A: "abt", B: "t", OLD: "abx", tied: "t", half_overlap: "ay"}
    schools_by_code |= dict.fromkeys([listed, zeros, malformed, None], "a")
    sources = populate_lake(
        lake,
        tmp_path,
        alunos=[
            {"ano": 2024, "id_municipio": code, "id_escola": school, "id_aluno": school}
            | {"alfabetizado": "1" if school == "x" else None}
            for code in schools_by_code
            for school in schools_by_code[code]
        ],
        municipio=[{"id_municipio": code} for code in (A, B)],
        diretorio_municipio=[{"id_municipio": " 5"}],
    )
    files_before = snapshot_parquet_files(lake)
    report = run_repair(lake, sources)
    main(["job", "repair-orphans", "--lake", lake.root, "--sources", str(tmp_path)])

    assert_rows(lake.read(REPAIRED, APPLIED_CODES), [(OLD, 3, A, 2)])
    students_df = lake.read(REPAIRED, SILVER_STUDENTS).filter(f"id_municipio = '{A}'")
    assert_rows(students_df.select(ORIGINAL_CODE), [(A,), (OLD,)] * 3)
    assert_rows(
        lake.read(REPAIRED, MUNICIPAL_INDICATOR),
        [
            (A, 2024, 16.67, 6, 3, False),
            (B, 2024, 0.0, 1, 0, False),
            (None, 2024, 0.0, 1, 0, False),
            (half_overlap, 2024, 0.0, 2, 0, True),
            *[
                (code, 2024, 0.0, 1, 0, True)
                for code in (tied, listed, zeros, malformed)
            ],
        ],
    )
    assert report == read_report(lake, "repair")
    assert report == {
        "codes_replaced": 1,
        "orphan_rows_before": 9,
        "orphan_rows_after": 6,
        "rows_without_code": 1,
    }
    assert files_before < snapshot_parquet_files(lake)


@pytest.mark.parametrize("wide_codes", [0, 6, 100])
def test_successor_ties_match_brute_force(spark, wide_codes):
    rng = random.Random(0)
    known_codes = [f"k{n:02}" for n in range(30)]
    orphan_codes = [f"o{n:02}" for n in range(60)]
    schools_by_code = {
        c: set(rng.sample("abcdefghijkl", rng.randint(1, 4)))
        for c in known_codes + orphan_codes
    }
    expected = []
    for orphan in orphan_codes:
        overlaps = {
            code: len(schools_by_code[orphan] & schools_by_code[code])
            for code in known_codes
        }
        top_codes = [
            code for code in known_codes if overlaps[code] == max(overlaps.values())
        ]
        expected.append(
            (
                orphan,
                len(schools_by_code[orphan]),
                top_codes[0],
                overlaps[top_codes[0]],
                len(top_codes) > 1,
            )
        )
    assert {row[-1] for row in expected} == {True, False}

    pairs = [
        (code, school) for code in schools_by_code for school in schools_by_code[code]
    ]
    students_df = small_table(spark, pairs, "id_municipio string, id_escola string")
    results_df = small_table(
        spark, [(code,) for code in known_codes], "id_municipio string"
    )
    assert_rows(successor_evidence(students_df, results_df, wide_codes), expected)


@pytest.mark.parametrize("job", [run_integration, run_repair])
def test_job_fails_without_writing_when_silver_tables_are_missing(
    spark, lake, small_tables, job
):
    with pytest.raises(MissingTableError):
        job(lake, SourceTables.at(spark, small_tables))
    assert not Path(lake.root).exists()
