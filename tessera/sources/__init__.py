"""Sources and sinks: typed table reads, CSV files and log-line streams."""
