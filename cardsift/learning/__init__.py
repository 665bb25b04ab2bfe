"""Models and statistics fitted to transactions, labels and predictions."""
