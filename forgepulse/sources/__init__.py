"""Sources and sinks: stored tables, hourly archives and CSV-staged bronze records."""
