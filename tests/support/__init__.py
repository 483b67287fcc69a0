"""Shared test helpers: synthetic inputs, reference implementations and assertions."""
