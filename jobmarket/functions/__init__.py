"""Column-level building blocks: rule data, matching, extraction and conversions."""
