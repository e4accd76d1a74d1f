"""Sources: planned API requests fetched on executors, and table folders."""
