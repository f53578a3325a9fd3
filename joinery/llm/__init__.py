"""Operators for preparing text corpora: filtering, de-duplication, mixing, token counts and packing."""
