"""Multi-step pipelines for daily ingestion and for building and refreshing the warehouse."""
