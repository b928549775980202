"""Composed jobs: one function per report or batch, from data folder to result."""
