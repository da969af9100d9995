"""End-to-end plans: build the panel, check it, publish a release."""
