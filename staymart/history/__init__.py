"""Change tracking: slowly changing dimensions, a change feed and incremental merges."""
