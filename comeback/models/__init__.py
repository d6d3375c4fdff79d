"""Models trained on event data: predictions, smoothed rates, segments and fraud scores."""
