"""Models trained on historical labels, search results and registry snapshots."""
