"""Domain-independent DataFrame operators for merges, skew handling, ordering and graphs."""
