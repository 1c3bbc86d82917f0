"""Cross-feed plans: quarantine, topic ingestion and the SQL warehouse."""
