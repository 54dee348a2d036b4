"""Jobs that count requests: the six metrics, their history and daily summaries."""
