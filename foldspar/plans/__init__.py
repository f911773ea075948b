"""End-to-end jobs that read their inputs and write their outputs."""
