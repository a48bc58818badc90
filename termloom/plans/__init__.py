"""End-to-end jobs that read input, apply operators and write output."""
