"""Batch ETL jobs, all of which are safe to rerun after an interruption."""
