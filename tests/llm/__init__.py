"""Tests for the corpus operators. All texts generated here are synthetic."""
