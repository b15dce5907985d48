"""Tests for the corpus operators. All texts, labels and vectors that these tests build are synthetic."""
