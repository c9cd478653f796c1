"""Harvest planning: scopes, requests, time windows and their sizes."""
