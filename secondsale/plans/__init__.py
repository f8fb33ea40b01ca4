"""End-to-end jobs that compose transformations and write their outputs."""
