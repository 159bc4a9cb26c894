"""Feed-agnostic table operators. Each takes and returns DataFrames."""
