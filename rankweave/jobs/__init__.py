"""End-to-end jobs that read inputs from storage and publish their results."""
