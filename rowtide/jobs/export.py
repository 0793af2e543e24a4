"""Export events and orders as JSON Lines."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct, transform, when

from rowtide.functions.codec import encode_image, json_with_nulls
from rowtide.operators.events import simplified_event_json, with_simplified_event
from rowtide.session import materialize, run_concurrently
from rowtide.shop import ORDER_ITEMS, ORDERS
from rowtide.sources.files import MARKER_OPTION, HadoopPath, write_new_table

logger = logging.getLogger(__name__)

# Readers of an export skip this subdirectory because its name starts with an underscore.
MALFORMED_FOLDER = "_malformed/records"


def export_simplified(
    records: DataFrame, output_dir: str, clock_ms: int | None = None
) -> DataFrame:
    """Write one simplified event per record to a new directory and return the exported rows.

    Malformed records are exported as the line ``null``. They are also saved in full under
    ``_malformed``, and their count is logged. ``clock_ms`` defaults to the export time.
    """

    def has_image(side: str) -> Column:
        return when(isnotnull("simplified"), isnotnull(f"simplified.{side}"))

    lines = materialize(
        with_simplified_event(records, clock_ms).select(
            "record_id",
            "simplified.operation",
            col("simplified.table").alias("table_name"),
            has_image("before").alias("has_before"),
            has_image("after").alias("has_after"),
            simplified_event_json().alias("line"),
            when(isnull("simplified"), struct(records.columns)).alias("malformed"),
        )
    )
    malformed = lines.where(isnull("operation")).select("malformed.*")
    # Disable Spark's success marker: the output is only complete once both writes finish.
    writer = lines.select("line").write.mode("append").option(MARKER_OPTION, False)
    with HadoopPath(records.sparkSession, output_dir).completing():
        malformed_count, _ = run_concurrently(
            records.sparkSession,
            lambda: write_new_table(
                malformed, f"{output_dir}/{MALFORMED_FOLDER}"
            ).count(),
            lambda: writer.text(output_dir),
        )
    if malformed_count:
        logger.warning(
            "%d malformed records are kept in %s/%s",
            malformed_count,
            output_dir,
            MALFORMED_FOLDER,
        )
    return lines.drop("malformed")


def export_order_documents(documents: DataFrame, output_dir: str) -> None:
    """Write nested orders to a new directory, using row image encoding to keep amounts exact."""
    item_spec = ORDER_ITEMS.only("product_name", "quantity", "price")
    items = transform(
        "order_items", lambda item: encode_image(item_spec, item.getField)
    )
    document = encode_image(ORDERS).withField("order_items", items)
    documents.select(json_with_nulls(document)).write.text(output_dir)
