"""Operators: DataFrame-to-DataFrame building blocks (as-of lookup, snapshots,
totals, ranking, hopping windows)."""
