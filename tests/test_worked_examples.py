"""Test analysis and audit queries on small datasets against hand-calculated results."""

import math
from itertools import count

import pytest

from cartilha.catalog import QUERIES
from cartilha.schema import INDICATOR_UPDATE, LEVEL_SHARES, MEASUREMENT, TARGET_UPDATE
from tests.support import NAN, assert_rows, utc, write_source_tables

# Municipalities A and B belong to state AV; C is missing from the directory lookup table.
A, B, C = "0000001", "0000002", "0000003"
DICTIONARY_ENTRIES = [
    ("alunos", "alfabetizado", "1", "Sim"),
    ("alunos", "alfabetizado", "0", "Não"),
    ("alunos", "presenca", "1", "Presente"),
    ("alunos", "rede", "2", "Estadual"),
    *[(table, "rede", "3", "Municipal") for table in ("alunos", "municipio", "uf")],
]
LOOKUP_TABLES = {
    "dicionario": [
        dict(zip(["id_tabela", "nome_coluna", "chave", "valor"], x))
        for x in DICTIONARY_ENTRIES
    ],
    "diretorio_municipio": [
        {"id_municipio": m, "nome": m, "sigla_uf": "AV"} for m in (A, B)
    ],
    "diretorio_uf": [{"sigla": "AV", "regiao": "Norte"}],
}
NOON = utc("2026-11-05T12:00:00")
LATER = utc("2026-11-06T12:00:00")

_ids = count()


def make_student_rows(
    municipality_id, year, literate: int, total: int, **fields
) -> list[dict]:
    base_row = {"id_municipio": municipality_id, "ano": year}
    labels = ["1"] * literate + ["0"] * (total - literate)
    return [
        base_row | {"id_aluno": str(next(_ids)), "alfabetizado": x} | fields
        for x in labels
    ]


def scored(
    municipality_id, year, *scores: float, literate: int = 0, **fields
) -> list[dict]:
    return [
        make_student_rows(
            municipality_id, year, literate, 1, proficiencia=score, **fields
        )[0]
        for score in scores
    ]


def make_targets_row(edition, targets_by_year: dict[int, float], **fields) -> dict:
    return {"ano": edition, **fields} | {
        f"meta_alfabetizacao_{y}": x for y, x in targets_by_year.items()
    }


def make_event(event_type: str, time: str, **fields) -> dict:
    defaults = {"uf_sigla": "AV", "ano": 2025, "event_timestamp": f"2026-11-05T{time}"}
    return (
        {"entrega_id": next(_ids), "recebido_em": NOON, "event_type": event_type}
        | defaults
        | fields
    )


@pytest.fixture
def expect(spark, tmp_path, request):
    """Return a helper that looks up a query by test name, runs it and asserts its output rows."""

    def assert_query_result(rows: list[tuple], **tables: list[dict]) -> None:
        query = QUERIES[request.node.name.removeprefix("test_")]
        assert_rows(
            query(spark, write_source_tables(tmp_path, **LOOKUP_TABLES | tables)), rows
        )

    return assert_query_result


def test_targets_long(expect):
    state_targets = [(" av", 101), ("AV", 101), ("AV", 80)]
    expect(
        meta_alfabetizacao_brasil=[
            make_targets_row(2024, {2024: 60, 2025: NAN}, rede="Pública")
        ],
        meta_alfabetizacao_uf=[
            make_targets_row(2024, {2030: x}, sigla_uf=uf) for uf, x in state_targets
        ],
        meta_alfabetizacao_municipio=[make_targets_row(None, {2026: 5})],
        rows=[
            ("country", None, 2024, "Pública", 2024, 60.0),
            ("state", "AV", 2024, None, 2030, 101.0),
            ("state", "AV", 2024, None, 2030, 80.0),
            ("municipality", None, None, None, 2026, 5.0),
        ],
    )


def test_target_revisions(expect):
    editions = [(2023, 80), (2024, 80), (2026, 70), (2026, 75)]
    expect(
        meta_alfabetizacao_brasil=[
            make_targets_row(edition, {2030: x}) for edition, x in editions
        ],
        rows=[("country", None, None, 2030, 2026, 75.0, 2024, 80.0, -5.0)],
    )


def test_target_gap(expect):
    """Rates use half-even rounding, while gaps round half away from zero."""
    targets = [("1", 50.125), (A, 20), (B, 3.12)]
    expect(
        alunos=make_student_rows(A, 2024, 1, 2)
        + make_student_rows(B, 2024, 1, 32)
        + make_student_rows(A, 2023, 1, 1),
        meta_alfabetizacao_municipio=[
            make_targets_row(2024, {2024: x}, id_municipio=m) for m, x in targets
        ],
        rows=[
            (A, 2024, 50.0, 2, 50.125, -0.13, False),
            (B, 2024, 3.12, 32, 3.12, 0.0, True),
            (A, 2023, 100.0, 1, None, None, None),
        ],
    )


def test_target_gap_ranking(expect):
    expect(
        alunos=make_student_rows(A, 2024, 1, 2)
        + make_student_rows(B, 2024, 2, 4)
        + make_student_rows(C, 2024, 0, 1),
        meta_alfabetizacao_municipio=[
            make_targets_row(2024, {2024: 60}, id_municipio=m) for m in (A, B, C)
        ],
        rows=[
            (2024, C, None, -60.0, 1, 0.6, 1, 1),
            (2024, B, "AV", -10.0, 4, 0.4, 2, 1),
            (2024, A, "AV", -10.0, 2, 0.2, 3, 2),
        ],
    )


def test_state_targets_vs_results(expect):
    expect(
        alunos=make_student_rows(A, 2024, 1, 2)
        + make_student_rows(B, 2024, 3, 4)
        + make_student_rows(C, 2024, 1, 1),
        meta_alfabetizacao_uf=[make_targets_row(2024, {2024: 70}, sigla_uf="av")],
        meta_alfabetizacao_municipio=[
            make_targets_row(2024, {2024: 75}, id_municipio=m) for m in (A, B)
        ],
        rows=[("AV", 2024, 6, 66.67, 70.0, -3.33, 2, 1)],
    )


def test_national_progress(expect):
    half_literate_rows = [
        row
        for year in (2022, 2024, 2025, 2027, None)
        for row in make_student_rows(A, year, 1, 2)
    ]
    expect(
        alunos=half_literate_rows + make_student_rows(None, 2023, 101, 200),
        meta_alfabetizacao_brasil=[make_targets_row(2024, {2024: 49.875, 2025: 1})],
        rows=[
            (2022, 50.0, None, None, None, None),
            (2023, 50.5, 0.5, "progress", None, None),
            (2024, 50.0, -0.5, "regression", 49.875, 0.13),
            (2025, 50.0, 0.0, "stagnation", None, None),
            (2027, 50.0, None, None, None, None),
        ],
    )


def test_stagnation_streaks(expect):
    literate_by_year = {2020: 2, 2021: 1, 2022: 1, 2024: 1, 2025: 0}
    expect(
        alunos=[
            row
            for year, k in literate_by_year.items()
            for row in make_student_rows(A, year, k, 2)
        ],
        rows=[(A, 2021, 2022, 2, 100.0, 50.0)],
    )


def test_rate_trend_2030(expect):
    literate_counts = {
        A: {2022: 0, 2023: 1, 2026: 4},
        B: {2022: 2, 2023: 2, 2024: 2},
        C: {2022: 1},
    }
    editions = [
        make_targets_row(year, {2030: x}, id_municipio=A)
        for year, x in [(2023, 99), (2024, 80)]
    ]
    expect(
        alunos=[
            r
            for m in literate_counts
            for y, k in literate_counts[m].items()
            for r in make_student_rows(m, y, k, 4)
        ],
        meta_alfabetizacao_municipio=editions,
        rows=[
            (A, 3, 25.0, 100.0, 80.0, -5.0, True),
            (B, 3, 0.0, 50.0, None, None, None),
        ],
    )


def test_rate_change_decomposition(expect):
    """A's rate rises 100 points at a mean weight of 3/8. The remainder comes from B's increased student share."""
    groups = [
        (A, 2024, 0, 2),
        (B, 2024, 2, 2),
        (A, 2025, 1, 1),
        (B, 2025, 3, 3),
        (A, 2027, 0, 1),
    ]
    expect(
        alunos=[row for group in groups for row in make_student_rows(*group)],
        rows=[("AV", 2025, 100.0, 50.0, 37.5, 12.5)],
    )


def test_repeater_progress(expect):
    expect(
        alunos=[
            *scored(A, 2024, 700, id_aluno="s"),
            *scored(A, 2025, 760, id_aluno="s"),
            *scored(B, 2025, 720, literate=1, id_aluno="s"),
            *scored(A, 2026, NAN, literate=1, id_aluno="s"),
            *[
                row
                for year in (2024, 2026)
                for row in scored(A, year, 1, id_aluno="skips")
            ],
        ],
        rows=[
            (2025, False, True, 1, 1, 700.0, 760.0),
            (2026, True, True, 1, 0, None, None),
        ],
    )


def test_rate_geography_rollup(expect):
    expect(
        alunos=make_student_rows(A, 2024, 1, 2) + make_student_rows(None, 2024, 1, 1),
        rows=[
            ("municipality", 2024, "Norte", "AV", A, 2, 1, 50.0),
            ("state", 2024, "Norte", "AV", None, 2, 1, 50.0),
            ("region", 2024, "Norte", None, None, 2, 1, 50.0),
            ("municipality", 2024, None, None, None, 1, 1, 100.0),
            ("state", 2024, None, None, None, 1, 1, 100.0),
            ("region", 2024, None, None, None, 1, 1, 100.0),
            ("country", 2024, None, None, None, 3, 2, 66.67),
        ],
    )


def test_weighted_rate_and_participation(expect):
    expect(
        alunos=[
            *scored(A, 2024, 800, literate=1, presenca="1", peso_aluno=3),
            *scored(A, 2024, 700, presenca="1", peso_aluno=1),
            *scored(A, 2024, 900, presenca="1", peso_aluno=0),
            *scored(A, 2024, 900, peso_aluno=1),
            *make_student_rows(None, None, 1, 1),
        ],
        rows=[
            (A, 2024, 4, 3, 75.0, 2, 75.0, 775.0),
            (None, None, 1, 0, 0.0, 0, None, None),
        ],
    )


def test_school_ranking(expect):
    """The municipality rate (24/49) includes the school below the minimum size for ranking."""
    schools = {"p": (5, 10), "q": (10, 20), "r": (0, 10), "small": (9, 9)}
    expect(
        alunos=[
            row
            for s, counts in schools.items()
            for row in make_student_rows(A, 2024, *counts, id_escola=s)
        ],
        rows=[
            (2024, A, "p", 10, 50.0, 1, 3, 1.02),
            (2024, A, "q", 20, 50.0, 1, 3, 1.02),
            (2024, A, "r", 10, 0.0, 3, 3, -48.98),
        ],
    )


def test_network_gap(expect):
    groups = [(A, "3", 2), (A, "2", 3), (B, "3", 1), (C, "9", 1)]
    expect(
        alunos=[
            row
            for m, code, n in groups
            for row in make_student_rows(m, 2024, 1, n, rede=code)
        ],
        rows=[(A, 2024, 2, 3, 50.0, 33.33, 16.67), (B, 2024, 1, 0, 100.0, None, None)],
    )


def test_literacy_inequality(expect):
    expect(
        alunos=make_student_rows(A, 2024, 1, 1)
        + make_student_rows(B, 2024, 0, 3)
        + make_student_rows(C, 2024, 0, 2),
        rows=[
            ("AV", 2024, 2, 25.0, 0.0, 100.0, 0.75),
            (None, 2024, 1, 0.0, 0.0, 0.0, None),
        ],
    )


def test_score_level_shares(expect):
    expect(
        alunos=scored(A, 2024, 648, 650, 825, 825, math.inf),
        rows=[(A, 2024, None, 4, 737.0, 25.0, 25.0, *[0.0] * 6, 50.0)],
    )


def test_weighted_score_percentiles(expect):
    weights = {700: 0.1, 710: 0.4, 720: 0.5, 999: 0}
    expect(
        alunos=[
            scored(A, None, score, peso_aluno=w)[0] for score, w in weights.items()
        ],
        rows=[("AV", None, 3, 700.0, 710.0, 710.0, 720.0, 720.0)],
    )


def test_student_percentile_rank(expect):
    scores = [
        ("p", A, 700),
        ("q", A, 710),
        ("r", A, 710),
        ("s", None, 705),
        ("t", A, NAN),
    ]
    expect(
        alunos=[
            scored(m, 2024, score, id_aluno=student_id)[0]
            for student_id, m, score in scores
        ],
        rows=[
            (2024, A, "p", 700.0, 12.5, 100 / 6),
            (2024, A, "q", 710.0, 75.0, 200 / 3),
            (2024, A, "r", 710.0, 75.0, 200 / 3),
            (2024, None, "s", 705.0, 37.5, 50.0),
        ],
    )


def test_cut_score_sensitivity(expect):
    expect(
        alunos=scored(C, 2024, 693, 743),
        rows=[
            (None, 2024, 693, 2, 2, 100.0),
            *[(None, 2024, cut_score, 2, 1, 50.0) for cut_score in range(698, 744, 5)],
            *[(None, 2024, cut_score, 2, 0, 0.0) for cut_score in range(748, 794, 5)],
        ],
    )


def test_state_live_view(expect):
    expect(
        meta_alfabetizacao_uf=[
            make_targets_row(2025, {2025: 60}, sigla_uf="AV", taxa_alfabetizacao=50)
        ],
        streaming_eventos=[
            make_event(INDICATOR_UPDATE, "10:00:00-03:00", taxa_alfabetizacao=60.125),
            make_event(INDICATOR_UPDATE, "12:00:00Z", taxa_alfabetizacao=99),
            make_event(TARGET_UPDATE, "12:00:00Z", uf_sigla="bq", meta_pactuada=70),
        ],
        rows=[
            ("AV", 2025, 60.125, "stream", 60.0, "batch", 0.13),
            ("BQ", 2025, None, None, 70.0, "stream", None),
        ],
    )


def test_measurement_target_asof(expect):
    """The as-of join includes targets at the measurement's timestamp and breaks ties by highest target."""
    expect(
        streaming_eventos=[
            make_event(
                MEASUREMENT, "11:59:59Z", event_id="early", taxa_alfabetizacao=55
            ),
            make_event(
                MEASUREMENT, "12:00:00Z", event_id="noon", taxa_alfabetizacao=55
            ),
            make_event(TARGET_UPDATE, "12:00:00Z", meta_pactuada=50),
            make_event(TARGET_UPDATE, "09:00:00-03:00", meta_pactuada=55),
            make_event(TARGET_UPDATE, "12:00:00.000001Z", meta_pactuada=90),
        ],
        rows=[
            ("early", "AV", 2025, utc("2026-11-05T11:59:59"), 55.0, None, None, None),
            ("noon", "AV", 2025, NOON, 55.0, 55.0, NOON, True),
        ],
    )


def test_snapshot_diff(expect):
    def make_snapshot(time: str, **municipality_by_student: str) -> list[dict]:
        rows = [
            {"id_aluno": student_id, "id_municipio": m}
            for student_id, m in municipality_by_student.items()
        ]
        return [
            row | {"ano": 2026, "extraido_em": utc(f"2026-09-{time}")} for row in rows
        ]

    expect(
        alunos_cargas=[
            *make_snapshot("01T10:00", respelt=A, moves=A, leaves=A),
            *make_snapshot("05T10:00", replaced=A),
            *make_snapshot("05T11:00", respelt=" 1", moves=B, joins=B) * 2,
        ],
        rows=[
            ("2026-09-05", "moves", 2026, "2026-09-01", "changed", 1, 1),
            ("2026-09-05", "leaves", 2026, "2026-09-01", "removed", 1, 0),
            ("2026-09-05", "joins", 2026, "2026-09-01", "added", 0, 1),
        ],
    )


def test_key_normalization_audit(expect):
    expect(
        alunos=make_student_rows("1", 2024, 0, 2)
        + make_student_rows(A, 2024, 0, 1)
        + make_student_rows(None, 2024, 0, 1),
        uf=[{"sigla_uf": " av"}],
        rows=[("alunos", "1", A, 2), ("uf", " av", "AV", 1)],
    )


def test_dedup_audit(expect):
    expect(
        alunos=[{"proficiencia": NAN}, {}, {}, {"ano": 2024}],
        uf=[{"ano": 2024}, {"ano": 2025}],
        streaming_eventos=[
            make_event(MEASUREMENT, "", uf_sigla=state) for state in ("AV", "av ")
        ],
        rows=[("dados_alunos", 4, 2, 2), ("streaming_eventos", 2, 1, 1)],
    )


def test_municipality_match_audit(expect):
    expect(
        alunos=make_student_rows(A, 2024, 0, 2)
        + make_student_rows(B, 2024, 0, 1) * 3
        + make_student_rows(None, 2024, 0, 1),
        municipio=[{"id_municipio": "1"}, {"id_municipio": A}, {}],
        rows=[(A, "both", 2), (B, "left_only", 1), (None, "both", 1)],
    )


def test_lookup_loss_audit(expect):
    expect(
        alunos=[
            *[{"id_municipio": "1", "rede": " 3"}] * 2,
            {"id_municipio": A, "rede": "3"},
        ],
        diretorio_municipio=[
            {"id_municipio": A, "nome": name} for name in ("x", "x", None)
        ],
        rows=[
            ("id_municipio", "1", "unknown", 0, 2),
            ("id_municipio", A, "multiplied", 2, 1),
            ("rede", " 3", "unknown", 0, 2),
        ],
    )


def test_student_key_conflicts(expect):
    expect(
        alunos=[
            *scored(A, 2024, 700, None, id_aluno="s"),
            *scored(B, 2024, 700, id_aluno="s"),
            *scored(A, 2024, NAN, None, id_aluno="same"),
            *scored(A, 2024, 1, 2, id_aluno=None),
        ],
        rows=[("s", 2024, 3, "id_municipio,id_municipio_nome,proficiencia")],
    )


def test_cut_score_audit(expect):
    expect(
        alunos=scored(A, 2024, 743, 742.99, NAN, literate=1)
        + scored(A, 2024, 743, 800),
        rows=[(A, 2024, 4, 3, 1, 2, 75.0)],
    )


def test_school_score_anomalies(expect):
    """In 2024 the median change is 3 and the median absolute deviation (MAD) is 2. In 2025 both are 0."""
    means = {
        2023: [700, 700, 700, 700],
        2024: [700, 702, 704, 753],
        2025: [700, 702, 704, 900],
    }
    expect(
        alunos=[
            row
            for year, school_means in means.items()
            for school, mean in zip("pqrs", school_means)
            for row in scored(A, year, *[mean] * 10, id_escola=school)
        ],
        rows=[("s", 2024, 10, 753.0, 53.0, 25.0)],
    )


def test_published_rate_reconciliation(expect):
    base_row = {"id_municipio": A, "ano": 2024, "rede": "3"}
    expect(
        alunos=scored(A, 2024, 750, literate=1, rede="3")
        + scored(A, 2024, 700, NAN, rede="3"),
        municipio=[
            base_row | {"taxa_alfabetizacao": rate} for rate in (50.125, 40, 40, NAN)
        ],
        rows=[
            (A, 2024, "Municipal", 50.125, 2, 50.0, -0.13),
            (A, 2024, "Municipal", 40.0, 2, 50.0, 10.0),
        ],
    )


def test_state_rate_reconciliation(expect):
    expect(
        alunos=scored(A, 2024, 750, literate=1, rede="3")
        + scored(B, 2024, 700, 700, rede="3"),
        uf=[{"sigla_uf": "av", "ano": 2024, "rede": "3", "taxa_alfabetizacao": 30}],
        rows=[("AV", 2024, "Municipal", 30.0, 3, 33.33, 3.33)],
    )


def test_published_value_checks(expect):
    shares = dict.fromkeys(LEVEL_SHARES, 10.0)
    expect(
        uf=[
            shares | {LEVEL_SHARES[0]: x, "taxa_alfabetizacao": 100}
            for x in (20.5, 20.51, NAN)
        ],
        meta_alfabetizacao_uf=[
            make_targets_row(2024, {2024: 101, 2025: NAN, 2030: 90}, sigla_uf="av")
        ]
        * 2,
        municipio=[{"id_municipio": "1", "taxa_alfabetizacao": -0.01}],
        rows=[
            ("uf", None, None, "level_sum", 1),
            ("meta_alfabetizacao_uf", "AV", 2024, "target_range", 2),
            ("meta_alfabetizacao_uf", "AV", 2024, "target_order", 2),
            ("municipio", A, None, "rate_range", 1),
        ],
    )


def test_municipality_coverage(expect):
    published_rows = [{"id_municipio": m, "ano": 2024} for m in ("1", C)]
    expect(
        alunos=make_student_rows(A, 2024, 0, 1) * 2
        + make_student_rows(C, 2024, 0, 1)
        + make_student_rows(A, 2025, 0, 1),
        municipio=published_rows,
        meta_alfabetizacao_municipio=published_rows,
        rows=[
            (A, 2024, 2, 1, 1, True, True),
            (A, 2025, 1, 0, 0, True, False),
            (C, 2024, 1, 1, 1, False, False),
        ],
    )


def test_orphan_successor_codes(expect):
    schools = {A: "pq", B: "qr", C: "pqrs", "9": "z", "8": [None]}
    expect(
        alunos=[
            {"id_municipio": m, "id_escola": s} for m in schools for s in schools[m]
        ]
        * 2,
        municipio=[{"id_municipio": A}, {"id_municipio": B}],
        rows=[(C, 4, A, 2), ("0000009", 1, None, 0), ("0000008", 0, None, 0)],
    )


def test_municipality_code_lineage(expect):
    schools = {
        "3": "p",
        "1": "q",
        "2": "pq",
        "4": ["r", None],
        "5": [None],
        "0": "pr",
        "x": "pr",
    }
    expect(
        alunos=[
            {"id_municipio": m, "id_escola": s} for m in schools for s in schools[m]
        ],
        rows=[
            (A, A, 3),
            (B, A, 3),
            (C, A, 3),
            *[(m, m, 1) for m in ("0000004", "0000005")],
        ],
    )


def test_event_payload_conflicts(expect):
    expect(
        streaming_eventos=[
            make_event(MEASUREMENT, "", event_id="e"),
            make_event(
                MEASUREMENT, "", event_id="e", recebido_em=utc("2026-11-30T00:00:00")
            ),
            make_event(
                MEASUREMENT, "", event_id="e", recebido_em=LATER, taxa_alfabetizacao=1
            ),
            *[
                make_event(MEASUREMENT, "", event_id="respelt", uf_sigla=uf)
                for uf in ("AV", " av")
            ],
        ],
        rows=[("e", 3, 2, NOON, LATER, "taxa_alfabetizacao")],
    )
