"""Models that predict the timing and likelihood of customer payments."""
