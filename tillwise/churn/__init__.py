"""Churn modelling: preparation, balancing, scaling, training, explanation, scoring."""
