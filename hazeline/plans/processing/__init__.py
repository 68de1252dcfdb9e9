"""End-to-end pipelines from raw downloads to published output files."""
