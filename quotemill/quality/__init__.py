"""Data quality checks: rule violations, gaps, revisions, outliers and unmatched symbols."""
