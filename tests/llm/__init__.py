"""Tests for the corpus operators. All texts, pages and addresses generated here are synthetic."""
