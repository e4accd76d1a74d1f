"""Jobs: operators composed with reads and writes of tables."""
