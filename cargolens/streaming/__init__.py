"""Structured Streaming jobs over the shipment feed and inventory changes."""
