"""Sources and sinks: declared schemas, change-row readers, lookups and table writers."""
