"""Sources and sinks: declared schemas, table access, CSV, stage tables."""
