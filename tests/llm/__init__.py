"""Tests for the corpus operators. All texts, names and credentials are synthetic."""
