"""Restartable jobs, run by a scheduler, that read, transform, validate and write data and log each step."""
