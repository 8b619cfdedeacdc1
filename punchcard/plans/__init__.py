"""Multi-step pipelines for the analytics store: loads, refreshes, schema swaps and exports."""
