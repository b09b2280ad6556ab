"""Business reports over the Gold and model tables."""
