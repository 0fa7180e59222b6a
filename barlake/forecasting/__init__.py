"""Next-close forecasting: features, train/test splits, random forests and evaluation."""
