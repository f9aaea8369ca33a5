"""Readers, writers and the cleaning steps that turn raw files into model-ready tables."""
