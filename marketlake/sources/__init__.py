"""Sources: stored tables and landed vendor deliveries."""
