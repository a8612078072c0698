"""Readers that turn landed inputs into typed rows."""
