"""Streaming ingestion of CSV lines from the order export."""

from pyspark.sql import DataFrame, SparkSession

from ordertide.frames import row_hash
from ordertide.operators import cleaning
from ordertide.sources import feeds, order_export
from ordertide.sources.order_export import OrderExport
from ordertide.sources.store import Table
from ordertide.streaming.runner import Pace, make_append_writer, run_deduplicated_stream

INGESTED_ORDERS = "ingested_orders"
INGEST_REJECTS = "ingest_rejects"


def ingest_csv_lines(
    spark: SparkSession, source: str, output: str, pace: Pace = Pace()
) -> DataFrame:
    """Parse and deduplicate landed CSV lines, append them to a typed table and return the table.

    The stream keeps a 32-byte hash of each line to drop duplicates however late they arrive.
    Invalid lines go to a separate rejects table. Dates are parsed and text columns are cleaned.
    Missing numbers stay null because median imputation requires the full table.
    """
    landed_df = feeds.stream_feed(spark, source, "order_csv", pace.batch_bytes)
    orders_table = Table(spark, output, INGESTED_ORDERS)
    append_orders = make_append_writer(orders_table, pace)
    append_rejects = make_append_writer(Table(spark, output, INGEST_REJECTS), pace)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        batch_df.persist()
        try:
            orders_df = cleaning.parse_dates(order_export.filter_accepted(batch_df))
            append_orders(cleaning.clean_text_columns(orders_df), label)
            append_rejects(order_export.rejected(batch_df), label)
        finally:
            batch_df.unpersist()

    parsed_df = OrderExport.from_landed_lines(landed_df).parsed()
    run_deduplicated_stream(
        parsed_df, row_hash(parsed_df), write_batch, output, INGESTED_ORDERS, pace
    )
    return orders_table.read()
