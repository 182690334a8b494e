"""Column-level helpers: exact rounding, calendar keys, text folding, statistics."""
