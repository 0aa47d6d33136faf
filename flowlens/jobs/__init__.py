"""End-to-end batch jobs, composed from the sources, operators and models."""
