"""Price and provider models, trained on the cluster."""
