"""Customer, cancellation and demand models. Predictions are evaluated on a later holdout period."""
