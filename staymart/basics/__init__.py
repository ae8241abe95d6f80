"""Individual warehouse transformations, run in isolation to debug unexpected results."""
