"""Cleaning rules, rule chains and skew-safe ordered operators."""
