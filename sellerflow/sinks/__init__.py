"""Writers for the append-only history tables."""
