"""Models that predict churn, customer value and demand."""
