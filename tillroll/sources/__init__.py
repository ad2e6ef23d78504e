"""Sources and sinks: raw schemas, raw table scans, seed CSV loading, publishing, exports."""
