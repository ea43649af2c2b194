"""Jobs composed from operators: ingestion, rollups, forecasts and request batches."""
