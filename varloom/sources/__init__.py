"""Readers for input tables and text-based sequencing file formats."""
