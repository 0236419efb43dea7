"""End-to-end batch jobs that read input tables or feeds, write results and are safe to rerun."""
