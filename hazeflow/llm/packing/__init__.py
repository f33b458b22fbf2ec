"""Packing of tokenized documents into training sequences."""
