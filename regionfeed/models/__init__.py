"""Models trained on the current alerts: text classification, clustering and volume forecasting."""
