"""Writers: topic folders, append-only tables and keyed tables."""
