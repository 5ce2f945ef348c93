"""Sources and sinks: table readers, feed documents, JSON feed files."""
