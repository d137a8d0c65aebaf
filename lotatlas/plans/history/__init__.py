"""History of lots, prices and page views."""
