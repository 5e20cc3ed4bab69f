"""Sources and sinks for ticks and records. Paths are passed in and may be on any file system Spark supports."""
