"""Sources and sinks: line tables, text directories, stored tables and documents."""
