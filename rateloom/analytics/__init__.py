"""Reports on prices, networks and providers, for the application and for analysts."""
