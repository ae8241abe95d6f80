"""End-to-end jobs that sync the warehouse with its landing folder."""
