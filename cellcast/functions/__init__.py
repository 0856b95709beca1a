"""Column expressions: clock parsing, geohash decoding, encodings and metrics."""
