"""Jobs that write to the warehouse. Each publishes its tables atomically in one release."""
