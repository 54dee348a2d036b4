"""Approximate aggregation jobs that use small, mergeable summaries with bounded error."""
