"""The three layers of the warehouse: typed staging tables, a star schema and monthly marts."""
