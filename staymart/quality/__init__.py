"""Data quality audits for the source files, the loaded snapshots and the star schema."""
