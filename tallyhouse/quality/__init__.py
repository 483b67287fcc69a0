"""Data quality: raw data profiling, duplicate detection, post-load checks and constraint validation."""
