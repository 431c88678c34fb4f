"""Data quality profiling for raw sales: rules, summaries, estimates and anomaly detection."""
