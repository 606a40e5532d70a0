"""Design and analysis of A/B experiments.

Statistical tests expect one row per unit, with a boolean `pilot` column marking the treatment arm. They group by the
`by` columns, so a single job covers every experiment, metric and segment. Differences are pilot minus control.
"""
