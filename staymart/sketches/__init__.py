"""Approximate aggregations using fixed-size sketches to avoid the shuffle exact results need."""
