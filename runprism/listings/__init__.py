"""Human-readable reports built from entity tables."""
