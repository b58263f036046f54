"""Warehouse tables: specs, catalog registration and crash-safe writes."""
