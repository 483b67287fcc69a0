"""Tallyhouse builds a validated sales data warehouse and reports from raw invoice lines using Spark."""

import logging

__version__ = "0.1.0"

logging.getLogger(__name__).addHandler(logging.NullHandler())
