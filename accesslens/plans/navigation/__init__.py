"""Jobs that model the site as a graph of URL paths."""
