"""Models trained on sales data: segmentation, recommendation, forecasting and record repair."""
