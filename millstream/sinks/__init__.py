"""Writers: topic logs, line-delimited JSON and per-product CSV reports."""
