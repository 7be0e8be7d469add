"""Declarative data tests, column profiles and audits of the cleaning rules."""
