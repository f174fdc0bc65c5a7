"""Sources and sinks: raw responses, the bronze landing area and versioned tables."""
