"""Stateless column expressions that neither read data nor trigger a shuffle."""
