"""Models trained on the alert history."""
