"""Models trained on the hit log. Each trains and predicts in one call and handles empty training data."""
