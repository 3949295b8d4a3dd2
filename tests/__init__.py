"""Tests for the stayline library."""
