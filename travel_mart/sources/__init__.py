"""Read source data and write tables and reports on any Hadoop-compatible file system."""
