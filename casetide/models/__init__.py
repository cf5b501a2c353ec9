"""Estimators that forecast the next count, with utilities to save, load and explain them."""
