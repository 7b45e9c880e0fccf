"""Count-based models trained on the history. Each is fitted with an aggregation and applied with a join."""
