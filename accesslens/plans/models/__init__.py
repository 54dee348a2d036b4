"""Jobs that model baseline behaviour for anomaly detection."""
