"""Data lake jobs: extraction into Bronze, cleaning into Silver, and Gold indicators."""
