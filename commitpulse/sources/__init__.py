"""Sources and sinks: tables, keyed logs, request files and quarantines."""
