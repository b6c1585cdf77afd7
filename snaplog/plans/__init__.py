"""The playlist model and its jobs, built from the generic operators."""
