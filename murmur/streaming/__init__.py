"""Continuous queries over the chat topic."""
