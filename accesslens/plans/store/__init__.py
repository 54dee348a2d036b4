"""Jobs on stored totals: the dashboard, conversions, maintenance and audits."""
