"""Model training and inference: text features, classification, regression and factorisation."""
