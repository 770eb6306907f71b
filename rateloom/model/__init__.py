"""Domain model shared by all jobs: bundles, offers, prices, providers and documents."""
