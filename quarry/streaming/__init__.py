"""Structured Streaming sources, sinks and stream transformations."""

from quarry.streaming.feed import (
    RECORD_SCHEMA,
    ResultTable,
    burst_cells,
    bursts,
    copies,
    keyword_alerts,
    keyword_window_counts,
    read_records,
    record_word_counts,
    run_append,
    run_enriched,
    run_upsert,
    with_event_date,
    write_records,
)

__all__ = ["RECORD_SCHEMA", "ResultTable", "burst_cells", "bursts", "copies", "keyword_alerts", "keyword_window_counts",
           "read_records", "record_word_counts", "run_append", "run_enriched", "run_upsert", "with_event_date",
           "write_records"]
