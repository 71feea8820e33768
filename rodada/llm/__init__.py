"""Operations on text, vector and web tables for preparing language-model training data."""
