"""Troubleshooting jobs: failing resources, outages and root cause analysis."""
