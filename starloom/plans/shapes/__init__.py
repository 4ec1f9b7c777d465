"""Area calculations for 2D shapes whose dimensions are raw text input."""
