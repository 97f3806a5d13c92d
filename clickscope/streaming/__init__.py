"""Structured Streaming jobs for the ad-click topic."""
