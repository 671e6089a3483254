"""Readers and writers for the lake's layers."""
