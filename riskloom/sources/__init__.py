"""Data sources and sinks: loan files, stored tables, models and the run log."""
