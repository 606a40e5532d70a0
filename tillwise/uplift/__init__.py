"""Customer features, treatment-effect models and campaign targeting.

Throughout this package, `w` is the treatment indicator (1 for treated, 0 for control), `y` is the outcome
and `uplift` is the predicted treatment effect on that outcome.
"""
