"""User-facing jobs. Each composes operators and publishes its result."""
