"""Tests for the staylake library."""
