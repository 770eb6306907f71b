"""Readers and writers for CSV, JSON documents, stored tables and scratch space."""
