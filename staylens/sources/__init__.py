"""Sources and sinks: Parquet input tables and CSV landing-folder loaders."""
