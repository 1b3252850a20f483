"""Models trained on sales data, each stored with an evaluation metric."""
