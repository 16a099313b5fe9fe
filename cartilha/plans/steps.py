"""Individual pipeline steps exposed as queries, for debugging unexpected results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha.functions.keys import municipality_key, state_key
from cartilha.functions.literacy import has_score, is_literate
from cartilha.functions.numbers import rounded_percent
from cartilha.functions.times import utc_day
from cartilha.operators import cleaning, decoding
from cartilha.operators.joins import mark_matches
from cartilha.plans import extracts, gold
from cartilha.plans.assessment import Assessment
from cartilha.plans.queries import RUN_DAY, store_in_silver
from cartilha.plans.silver import SILVER_STUDENTS
from cartilha.schema import MUNICIPALITY_YEAR, TARGET_PREFIX
from cartilha.sources import events
from cartilha.sources.lake import INGESTION_DATE, SILVER, Lake
from cartilha.sources.snapshots import with_lineage, write_snapshot
from cartilha.sources.tables import SourceTables

ENROLMENT_SQL = """
    SELECT ano, rede, count(*) AS student_rows, count(DISTINCT id_escola) AS schools
    FROM {alunos}
    GROUP BY ano, rede
"""


def source_enrolment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count source student rows and schools per year and network code using SQL."""
    return SourceTables.at(spark, sf_dir).sql(ENROLMENT_SQL)


def published_municipal_figures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the literacy rate and mean score from raw municipal results, with English aliases."""
    return SourceTables.at(spark, sf_dir)[extracts.MUNICIPAL_RESULTS].select(
        *MUNICIPALITY_YEAR,
        F.col("rede").alias("network_code"),
        F.col("taxa_alfabetizacao").alias("published_rate"),
        F.col("media_portugues").alias("mean_score"),
    )


def student_network_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the dictionary's network codes and labels with the student row count for each."""
    sources = SourceTables.at(spark, sf_dir)
    labels = decoding.dictionary_slice(sources["dicionario"], "alunos", "rede")
    code_counts = sources["alunos"].groupBy(F.col("rede").alias("chave")).count()
    row_count = F.coalesce("count", F.lit(0)).alias("row_count")
    return labels.join(code_counts, "chave", "left").select("chave", "valor", row_count)


def students_with_place_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return raw student rows with only the municipality name lookup applied."""
    sources = SourceTables.at(spark, sf_dir)
    directory = sources["diretorio_municipio"]
    return decoding.add_names(
        sources["alunos"], directory, "id_municipio", "id_municipio"
    )


def students_with_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return raw student rows with only the decoding step applied."""
    sources = SourceTables.at(spark, sf_dir)
    coded_columns = extracts.ENTITIES[extracts.STUDENTS].coded
    return decoding.decode(
        sources["alunos"], sources["dicionario"], "alunos", coded_columns
    )


def results_with_lineage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the municipal results with lineage columns, as passed to the snapshot writer."""
    results = Assessment.open(spark, sf_dir).extracted(extracts.MUNICIPAL_RESULTS)
    return with_lineage(results, F.lit(RUN_DAY))


def delivery_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the UTC ingestion date of each delivery."""
    deliveries = SourceTables.at(spark, sf_dir)[events.EVENTS]
    ingestion_date = utc_day("recebido_em").alias(INGESTION_DATE)
    return deliveries.select("entrega_id", "recebido_em", ingestion_date)


def archived_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the event from each readable event file, without cleaning it."""
    files = SourceTables.at(spark, sf_dir)["arquivos_eventos"]
    return events.readable_events(events.parse_event_files(files))


def delivery_state_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw and normalised state key of each delivery."""
    return SourceTables.at(spark, sf_dir)[events.EVENTS].select(
        "entrega_id",
        F.col("uf_sigla").alias("raw_key"),
        state_key("uf_sigla").alias("clean_key"),
    )


def student_municipality_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the raw and normalised municipality key of each student row."""
    return SourceTables.at(spark, sf_dir)["alunos"].select(
        "id_aluno",
        "ano",
        F.col("id_municipio").alias("raw_key"),
        municipality_key("id_municipio").alias("clean_key"),
    )


def distinct_raw_students(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean student rows without decoding them, so that unknown codes remain visible."""
    return cleaning.clean(SourceTables.at(spark, sf_dir)["alunos"])


def municipality_schools(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct pairs of normalised municipality key and school ID."""
    students = Assessment.open(spark, sf_dir).normalized("alunos")
    return students.select("id_municipio", "id_escola").distinct()


def students_with_match_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each cleaned student row's municipality has published results."""
    assessment = Assessment.open(spark, sf_dir)
    results = assessment.normalized(extracts.MUNICIPAL_RESULTS)
    return mark_matches(
        assessment.students(), results, "id_municipio", assessment.student_places()
    )


def stored_municipal_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write only the Silver municipal results table and read it back."""
    lake = Lake.fresh(spark)
    store_in_silver(Assessment.open(spark, sf_dir), lake, extracts.MUNICIPAL_RESULTS)
    return lake.read(SILVER, extracts.MUNICIPAL_RESULTS)


def stored_indicator_inputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the Silver student table and return the four columns that Gold reads."""
    lake = Lake.fresh(spark)
    store_in_silver(Assessment.open(spark, sf_dir), lake, extracts.STUDENTS)
    return lake.read(SILVER, SILVER_STUDENTS).select(
        *MUNICIPALITY_YEAR, "id_aluno", "alfabetizado"
    )


def stored_municipal_targets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the municipal targets as Gold reads them from the latest Bronze snapshot."""
    lake = Lake.fresh(spark)
    entity = extracts.MUNICIPAL_TARGETS
    write_snapshot(
        lake, entity, Assessment.open(spark, sf_dir).extracted(entity), RUN_DAY
    )
    return gold.read_latest_targets(lake)


def municipal_target_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the raw municipal targets' keys and the columns that Gold matches by prefix."""
    targets = SourceTables.at(spark, sf_dir)[extracts.MUNICIPAL_TARGETS]
    return cleaning.select_by_prefix(targets, MUNICIPALITY_YEAR, TARGET_PREFIX)


def literacy_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each cleaned student row's literacy label and the 0/1 flag used in the rate."""
    flag = is_literate().cast("long").alias("alfabetizado_flag")
    return (
        Assessment.open(spark, sf_dir)
        .students()
        .select("id_aluno", "ano", "alfabetizado", flag)
    )


def scored_share(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the percent of raw rows with a score per municipality and year, rounded like rates."""
    scored_percent = rounded_percent(F.count_if(has_score()), F.count("*")).alias(
        "scored_percent"
    )
    students = Assessment.open(spark, sf_dir).normalized("alunos")
    return students.groupBy(*MUNICIPALITY_YEAR).agg(scored_percent)


def indicator_in_year_order(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the municipal indicator sorted by year, then municipality, with nulls last."""
    indicator = gold.municipal_indicator(
        Assessment.open(spark, sf_dir).municipal_counts()
    )
    return gold.sort_by_year(indicator, "id_municipio")
