"""Machine learning models for price data: forecasting, clustering and anomaly detection."""
