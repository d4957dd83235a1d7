"""Iterative ranking plans and whole jobs built from the operators."""
