"""DataFrame transformations for extraction, cleaning, feature engineering and evaluation."""
