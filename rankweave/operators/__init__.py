"""DataFrame operators on ratings and factor models."""
