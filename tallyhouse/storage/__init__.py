"""Storage layer: warehouse tables, their layout, the audit log and CSV exports."""
