"""Payment models: exit prediction, forecasting, municipality clustering and anomaly detection."""
