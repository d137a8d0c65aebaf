"""Market reports and price models."""
