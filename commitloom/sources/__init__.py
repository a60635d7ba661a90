"""Read input tables, decode raw requests and write results."""
