"""Auction business logic as DataFrame transformations. `plans` connects them to input and output directories."""
