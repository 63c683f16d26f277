"""DataFrame -> DataFrame building blocks: decoding, deduplication, metrics,
rankings, ingestion joins and data-quality reports."""
