"""Model components shared across domains: ridge regression, boosting, encoders, parameter search and persistence."""
