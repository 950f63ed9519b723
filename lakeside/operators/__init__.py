"""Reusable DataFrame operators: deduplication, ranking, top-k, skew-safe
sequential scans, sketches, graph iterations and table maintenance."""
