"""Column-level building blocks: payload parsing, privacy masks, keys and clocks."""
