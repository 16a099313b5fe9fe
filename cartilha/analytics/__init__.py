"""Descriptive analyses of rates, targets and scores, for dashboards and policy questions."""
