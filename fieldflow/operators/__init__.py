"""Operators: rules, predicates, observation collapse, ordered sequences."""
