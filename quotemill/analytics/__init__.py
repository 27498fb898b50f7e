"""Reports on deduplicated daily bars: indicators, performance, market structure and co-movement."""
