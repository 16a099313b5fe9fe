"""Streaming jobs that deduplicate, validate and enrich deliveries into Silver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartilha.analytics.targets import get_yearly_targets
from cartilha.analytics.updates import EVENT_STATE_YEAR
from cartilha.functions.keys import state_key
from cartilha.functions.numbers import point_difference
from cartilha.functions.times import HOUR, parse_event_time
from cartilha.operators.cleaning import clean, normalize
from cartilha.operators.joins import join_on, lookup
from cartilha.operators.small import collect_small, small_table
from cartilha.plans.silver import SILVER_EVENTS, is_managed_by_stream
from cartilha.schema import (
    EVENT_FIELDS,
    INDICATOR_UPDATE,
    MEASUREMENT,
    STATE_YEAR,
    TARGET_UPDATE,
    schema_of,
)
from cartilha.sources import events
from cartilha.sources.lake import QUARANTINE, SILVER, Lake
from cartilha.streaming.sinks import (
    BatchStateTable,
    append_batch,
    append_to,
    get_batch_path,
    start_foreach_batch,
)

DEDUPLICATED_EVENTS = "eventos_sem_reentregas"
ACCEPTED_DELIVERIES = "entregas_aceitas"
REJECTED_DELIVERIES = "entregas_rejeitadas"
ENRICHED_DELIVERIES = "entregas_com_metas"

ENRICHED_SCHEMA = (
    schema_of("entrega_id", *EVENT_STATE_YEAR, "taxa_alfabetizacao", "state_name")
    .add("official_target", "double")
    .add("gap", "double")
)


def clean_landed_events(
    lake: Lake, interval: str | None = None, with_event_files: bool = False
) -> StreamingQuery | None:
    """Append cleaned landed events to the Silver event table, deduplicating with no time limit.

    This is the incremental version of `run_silver_events`, and its state grows with the table.
    `with_event_files` also streams the single-event files; it can't be changed on a restart. If no
    events have landed yet, return None without starting a query or writing anything.
    """
    spark = lake.spark
    landing_path = events.landing_folder(lake)
    path = lake.path(SILVER, SILVER_EVENTS)
    if lake.has(SILVER, SILVER_EVENTS) and not is_managed_by_stream(lake):
        raise ValueError(
            f"{path} is kept by the batch job; a stream would repeat its rows."
        )
    if not events.has_landed(lake, with_event_files):
        return None
    landed = events.stream_landed_events(lake).select(*EVENT_FIELDS)
    if with_event_files:
        parsed_files = events.parse_event_files(
            events.stream_event_files(spark, landing_path)
        )
        landed = landed.unionByName(events.readable_events(parsed_files))
    return append_to(clean(landed), path, interval)


def deduplicate_within_horizon(
    deliveries: DataFrame,
    lake: Lake,
    interval: str | None = None,
    horizon_hours: int = 48,
) -> StreamingQuery:
    """Write cleaned events, dropping duplicates delivered within `horizon_hours`.

    The output table serves as the deduplication state: each event is stored with its arrival time,
    and a batch is compared only with the batches that overlap the horizon. A redelivery is written
    again if the original has expired by the time it is read. Late events are never lost.
    """
    spark = lake.spark
    path = lake.path(SILVER, DEDUPLICATED_EVENTS)
    batch_state = BatchStateTable(spark, path, "batch long, newest long")
    horizon_micros = horizon_hours * HOUR * 1_000_000
    arrival_col = F.col("arrival_micros")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        max_arrivals = dict(
            collect_small(batch_state.received(batch_id), "batches within the horizon")
        )
        new_events = batch_df.groupBy(*EVENT_FIELDS).agg(
            F.min(arrival_col).alias("arrival_micros")
        )
        if max_arrivals:
            batch_paths = [
                get_batch_path(path, prior_batch_id) for prior_batch_id in max_arrivals
            ]
            stored = spark.read.schema(new_events.schema).parquet(*batch_paths)
            unexpired = stored.filter(
                arrival_col >= max(max_arrivals.values()) - horizon_micros
            )
            event_keys = new_events.select(*EVENT_FIELDS)
            duplicates = lookup(
                unexpired, event_keys, EVENT_FIELDS, "left_semi", null_matches=True
            )
            new_events = join_on(
                new_events, duplicates, EVENT_FIELDS, "left_anti", null_matches=True
            )
        append_batch(new_events, path, batch_id)

        max_arrivals[batch_id] = batch_df.agg(F.zeroifnull(F.max(arrival_col))).first()[
            0
        ]
        cutoff = max(max_arrivals.values()) - horizon_micros
        retained_batches = [
            entry for entry in max_arrivals.items() if entry[1] >= cutoff
        ]
        batch_state.hand_on(
            batch_id, small_table(spark, retained_batches, batch_state.columns)
        )

    arrival_micros = F.zeroifnull(F.unix_micros("recebido_em")).alias("arrival_micros")
    cleaned = normalize(deliveries).select(*EVENT_FIELDS, arrival_micros)
    return start_foreach_batch(cleaned, path, interval, process_batch)


def with_failed_field(deliveries: DataFrame, states: DataFrame) -> DataFrame:
    """Add `failed_field`: the first event field that fails validation, or null if all pass.

    A null value fails every rule.
    """
    known_states = states.select("sigla_uf", F.lit(True).alias("is_known"))
    joined = lookup(
        deliveries.withColumn("sigla_uf", state_key("uf_sigla")),
        known_states,
        ["sigla_uf"],
    )
    rules = {
        "event_id": F.col("event_id") != "",
        "event_type": F.col("event_type").isin(
            INDICATOR_UPDATE, TARGET_UPDATE, MEASUREMENT
        ),
        "event_timestamp": parse_event_time().isNotNull(),
        "uf_sigla": F.col("is_known"),
        "ano": F.col("ano").isNotNull(),
        "taxa_alfabetizacao": F.col("taxa_alfabetizacao").between(0, 100),
        "meta_pactuada": F.col("meta_pactuada").between(0, 100),
    }
    failed_field = F.coalesce(
        *[F.when(~rule.eqNullSafe(True), name) for name, rule in rules.items()]
    )
    return joined.select(*deliveries.columns, failed_field.alias("failed_field"))


def validate_deliveries(
    deliveries: DataFrame, states: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Write valid deliveries to Silver unchanged and quarantine the rest with their `failed_field`.

    `states` must have one row per `sigla_uf`.
    """
    accepted_path = lake.path(SILVER, ACCEPTED_DELIVERIES)
    rejected_path = lake.path(QUARANTINE, REJECTED_DELIVERIES)

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_valid = F.isnull("failed_field")
        append_batch(
            batch_df.filter(is_valid).drop("failed_field"), accepted_path, batch_id
        )
        append_batch(batch_df.filter(~is_valid), rejected_path, batch_id)

    return start_foreach_batch(
        with_failed_field(deliveries, states), accepted_path, interval, route_batch
    )


def with_official_targets(
    deliveries: DataFrame, states: DataFrame, state_targets: DataFrame
) -> DataFrame:
    """Join each delivery to its state's name and official target, and compute the gap to target."""
    state_names = states.select("sigla_uf", "nome").toDF("uf_sigla", "state_name")
    targets = get_yearly_targets(state_targets, STATE_YEAR).toDF(
        *EVENT_STATE_YEAR, "official_target"
    )
    with_state_names = lookup(normalize(deliveries), state_names, ["uf_sigla"])
    return (
        lookup(with_state_names, targets, EVENT_STATE_YEAR)
        .withColumn("gap", point_difference("taxa_alfabetizacao", "official_target"))
        .select(*ENRICHED_SCHEMA.names)
    )


def enrich_deliveries(
    deliveries: DataFrame,
    states: DataFrame,
    state_targets: DataFrame,
    lake: Lake,
    interval: str | None = None,
) -> StreamingQuery:
    """Enrich deliveries using `with_official_targets` and append them to a Silver table."""
    enriched = with_official_targets(deliveries, states, state_targets)
    return append_to(enriched, lake.path(SILVER, ENRICHED_DELIVERIES), interval)
