"""Column expressions used by the jobs: decoding, display and text rules."""
