"""Source readers and table storage for any Hadoop-compatible file system."""
