"""End-to-end jobs per business domain, built from the general operators."""
