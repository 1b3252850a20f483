"""Tests for the data warehouse."""
