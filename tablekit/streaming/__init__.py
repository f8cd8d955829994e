"""Streaming ingest, running daily sales and merges into stored tables."""

from tablekit.streaming.invoices import (
    clean_lines,
    customer_last_purchase_upsert,
    merge_last_purchase,
    read_lines_stream,
    run_clean_lines,
    run_daily_sales,
    run_last_purchase_upsert,
    run_watermarked_daily_sales,
    streaming_clean_lines,
    streaming_daily_country_sales,
)

__all__ = [
    "clean_lines", "customer_last_purchase_upsert", "merge_last_purchase", "read_lines_stream",
    "run_clean_lines", "run_daily_sales", "run_last_purchase_upsert",
    "run_watermarked_daily_sales", "streaming_clean_lines", "streaming_daily_country_sales",
]
