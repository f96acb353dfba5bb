"""Column-level building blocks: time windows, percentiles, health rules and display formats."""
