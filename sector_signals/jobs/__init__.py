"""Batch entry points that persist their results and can be safely restarted."""
