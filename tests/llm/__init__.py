"""Tests for the training data operators. All texts, pages and messages are synthetic."""
