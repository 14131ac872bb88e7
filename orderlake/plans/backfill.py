"""Backfill late-arriving exchange rates and revalue the affected orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from orderlake.functions.parsing import parse_day
from orderlake.models.facts import with_usd_amounts
from orderlake.models.staging import stage_exchange_rates
from orderlake.plans.audit import audited
from orderlake.plans.ingest import Inbox, Ingestion
from orderlake.plans.raw_loads import load_run
from orderlake.schemas import DAY, DOUBLE, BOOLEAN, LONG, STRING, schema
from orderlake.settings import Run
from orderlake.sources.warehouse import Warehouse
from orderlake.validation.feeds import RATES

RATE_CORRECTIONS_SCHEMA = schema(
    order_id=LONG,
    currency_code=STRING,
    order_date=DAY,
    was_stale=BOOLEAN,
    old_rate=DOUBLE,
    old_amount_usd=DOUBLE,
    is_stale=BOOLEAN,
    new_rate=DOUBLE,
    new_amount_usd=DOUBLE,
)
_PRICING_COLUMNS = ("rate_is_stale", "rate_to_usd", "total_amount_usd")


def backfill_rates(
    warehouse: Warehouse, rate_payloads: str, run: Run, invert_quotes: bool = False
) -> DataFrame:
    """Ingest exchange rate API responses and revalue stored orders whose rate has changed.

    Only partitions for the new quote dates are read, and only those with a changed order are
    overwritten. The corrections are written first and returned. They are kept as the run's audit
    trail, and a retry with the same run ID reuses them.
    """
    fact = warehouse.fact
    corrections = warehouse.table(
        "metadata/rate_corrections", RATE_CORRECTIONS_SCHEMA
    ).batch(run.run_id)
    with audited(warehouse, run) as counts:
        inbox = Inbox(rate_payloads=rate_payloads, invert_quotes=invert_quotes)
        Ingestion(warehouse, run).land_inbox(inbox, counts)
        load_run(warehouse, run.run_id, [RATES])
        rates = stage_exchange_rates(warehouse.read_raw(RATES.raw_table))

        fact.recover()
        if not corrections.is_complete():
            day = parse_day(col("rate_date")).alias("order_date")
            candidate_partitions = fact.partitions_of(
                RATES.landed(warehouse, run.run_id).select(day).dropna()
            )
            corrections.replace(
                rate_corrections(fact.read_partitions(candidate_partitions), rates)
            )
        changed_partitions = fact.partitions_of(corrections.read())
        fact.rewrite_partitions(
            with_usd_amounts(fact.read_partitions(changed_partitions), rates),
            changed_partitions,
        )
    return corrections.read()


def rate_corrections(facts: DataFrame, staged_rates: DataFrame) -> DataFrame:
    """Return old and new values for fact rows whose exchange rate or stale flag would change."""
    repriced = with_usd_amounts(
        facts.withColumn("old", struct(*_PRICING_COLUMNS)), staged_rates
    )
    changed = repriced.filter(
        "rate_is_stale <> old.rate_is_stale OR rate_to_usd <> old.rate_to_usd"
    )
    return changed.select(
        *RATE_CORRECTIONS_SCHEMA.names[:3], "old.*", *_PRICING_COLUMNS
    ).toDF(*RATE_CORRECTIONS_SCHEMA.names)
