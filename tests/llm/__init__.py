"""Tests for the corpus operators and the end-to-end pipeline."""
