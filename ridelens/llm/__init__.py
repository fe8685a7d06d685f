"""Text and embedding operators for preparing large training corpora."""
