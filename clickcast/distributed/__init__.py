"""Utilities that keep work distributed across the cluster regardless of key skew."""
