"""Models trained on trip data for prediction, clustering, forecasting and anomaly detection."""
