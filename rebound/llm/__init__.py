"""Text, vector and chat operators for preparing language-model training data."""
