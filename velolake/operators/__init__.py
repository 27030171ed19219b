"""DataFrame transformations: cleaning, validation, gold tables and shared algorithms."""
