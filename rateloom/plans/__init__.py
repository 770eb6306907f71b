"""Batch jobs that build and maintain the application's price table from downloaded documents."""
