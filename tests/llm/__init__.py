"""Tests for the corpus operators. All texts, people and credentials are fictional."""
