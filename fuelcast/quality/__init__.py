"""Data quality audits for raw batches, source feeds and stations."""
