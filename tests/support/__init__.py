"""Helpers for building small inputs and comparing results."""
