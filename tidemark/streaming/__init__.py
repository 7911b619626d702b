"""File-stream ingestion: each landed file is taken exactly once across stops and restarts."""
