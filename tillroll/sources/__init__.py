"""Sources and sinks: table scans, file drops, landing and publishing."""
