"""Datasets for dashboards and recurring analyses.

To filter a report as a dashboard's slicers would, pass it ``tables.sliced(...)`` as its source.
Ranks and shares are computed over stores, products, rules, representatives or periods, after the
fact tables have been aggregated to that grain.
"""
