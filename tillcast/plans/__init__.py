"""End-to-end batch jobs that compose operators and models, from input directories to output tables."""
