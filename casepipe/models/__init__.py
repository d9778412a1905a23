"""Models trained on the case data.

The features are categorical, so each model first aggregates case counts per combination of values and then iterates
over those weighted rows. The aggregates are materialized in the shared directory, so training scans the cases only
once, even if an executor is lost.
"""
