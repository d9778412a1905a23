"""Descriptive epidemiology: cases by demographics, location and time, and the resulting hospital demand.

Territories are keyed by their normalized codes. Null codes form their own group unless a function states otherwise.
Cases are always aggregated first, so the input to windows and joins is bounded by the number of locations and dates.
"""
