"""Sources and sinks: shard files, landed tables and result exports."""
