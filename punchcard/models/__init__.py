"""Predictive models and risk signals. Each trained model is evaluated against a simple baseline."""
