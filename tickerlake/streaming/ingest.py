"""Streaming ingestion: write provider responses to their raw zone slots, regardless of arrival order.

A slot's file does not record which fetch wrote it, and the bars of one fetch may span several batches. The
``journal`` table next to ``raw`` therefore stores the latest response per slot, and each batch is merged into the
affected date partitions. Rows are deduplicated, so replays are idempotent. Responses whose symbol is not a valid
partition value are reported in ``bad_symbols``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tickerlake.functions.slots import FILINGS, PRICES, Zone, can_name_folder
from tickerlake.operators import landing
from tickerlake.operators.pages import DEFAULT_BASE_URL, parse_pages, rejected_pages
from tickerlake.sources.partitioned import MergeTable
from tickerlake.sources.raw_zone import write_slots
from tickerlake.streaming.inbox import with_materialized_batch

Transform = Callable[[DataFrame], DataFrame]


def land_price_stream(bars: DataFrame, raw_root: str) -> DataStreamWriter:
    """Keep each hourly slot up to date with all bars from its latest fetch."""

    def get_latest_bars(candidates: DataFrame) -> DataFrame:
        return landing.with_slot_keys(landing.latest_bars_per_slot(candidates), PRICES)

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        _report_invalid_symbols(
            batch, "fetch_id", f"{raw_root}/bad_symbols/{PRICES.name}/batch={batch_id}"
        )
        _write_to_raw_zone(
            batch, PRICES, raw_root, get_latest_bars, landing.price_bodies
        )

    return bars.writeStream.foreachBatch(with_materialized_batch(ingest_batch))


def land_filing_stream(
    pages: DataFrame, raw_root: str, base_url: str = DEFAULT_BASE_URL
) -> DataStreamWriter:
    """Keep each daily slot up to date with its latest page that has filings. Invalid pages go to ``rejected_pages``."""

    def ingest_batch(parsed: DataFrame, batch_id: int) -> None:
        rejected_pages(parsed).write.parquet(
            f"{raw_root}/rejected_pages/batch={batch_id}", "overwrite"
        )
        _report_invalid_symbols(
            parsed, "page_id", f"{raw_root}/bad_symbols/{FILINGS.name}/batch={batch_id}"
        )
        _write_to_raw_zone(
            parsed, FILINGS, raw_root, landing.surviving_pages, landing.filing_files
        )

    return parse_pages(pages, base_url).writeStream.foreachBatch(
        with_materialized_batch(ingest_batch)
    )


def _report_invalid_symbols(
    responses: DataFrame, id_column: str, location: str
) -> None:
    invalid_rows = responses.filter(~can_name_folder(col("symbol"))).select(
        id_column, "symbol", "fetched_at"
    )
    if not invalid_rows.isEmpty():
        invalid_rows.distinct().write.parquet(location, "overwrite")


def _write_to_raw_zone(
    responses: DataFrame,
    zone: Zone,
    raw_root: str,
    get_latest: Transform,
    serialize: Transform,
) -> None:
    keyed_rows = landing.with_slot_keys(responses, zone)
    schema = get_latest(keyed_rows).schema
    journal = MergeTable(
        responses.sparkSession,
        f"{raw_root}/journal/{zone.name}",
        schema.toDDL(),
        "fetch_date",
    )
    merged = journal.merge(
        keyed_rows.select(*schema.names),
        lambda stored, incoming: get_latest(stored.unionByName(incoming)),
    )
    write_slots(
        serialize(
            merged.join(
                keyed_rows.select(*zone.keys).distinct(), zone.keys, "left_semi"
            )
        ),
        raw_root,
        zone,
    )
