"""Statistical models of bars and returns, trained and applied on Spark."""
