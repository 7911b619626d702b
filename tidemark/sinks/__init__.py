"""Writers: history tables and their publish step, staging, report tables, text exports."""
