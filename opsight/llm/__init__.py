"""Preparation of training corpora: filtering, de-duplication, counting and packing of texts."""
