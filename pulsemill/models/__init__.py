"""Models trained on the event logs: churn, segmentation, forecasting, likes and abuse detection."""
