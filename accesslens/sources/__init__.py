"""Storage readers and writers for tables, log files, topics and stores."""
